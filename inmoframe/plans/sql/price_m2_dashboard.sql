-- One town's price per m2 in whole-table month order (ordinal taken before the town filter).
WITH ordered AS (
  SELECT *, strftime(fecha_crawl, '%Y-%m') AS month,
         row_number() OVER (ORDER BY strftime(fecha_crawl, '%Y-%m') NULLS LAST, p_id) - 1 AS ordinal
  FROM listing_snapshot
)
SELECT CAST(ordinal AS BIGINT) AS ordinal, month, p_id, CAST(precio AS DOUBLE) / CAST(metros AS DOUBLE) AS precio_m2
FROM ordered
WHERE poblacion = 'Vilaserena de Mar' AND metros > 0
ORDER BY ordinal
