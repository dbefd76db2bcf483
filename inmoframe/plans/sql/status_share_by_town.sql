-- Legal-status counts per stored town text.
SELECT poblacion,
       count(*) AS n,
       count(*) FILTER (WHERE estatus = 'Ocupado') AS n_ocupado,
       count(*) FILTER (WHERE estatus = 'Subasta') AS n_subasta,
       count(*) FILTER (WHERE estatus = 'Arrendado') AS n_arrendado,
       count(*) FILTER (WHERE estatus = '') AS n_clear
FROM listing_snapshot
GROUP BY poblacion
