-- Sum of asking prices and listing count per stored town text.
SELECT poblacion, CAST(sum(precio) AS BIGINT) AS total_precio, count(*) AS n
FROM listing_snapshot
GROUP BY poblacion
