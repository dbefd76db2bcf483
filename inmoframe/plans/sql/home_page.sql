-- First page (20 rows) of the 100 most recently crawled listings, with gross yield in percent.
WITH ranked AS (
  SELECT s.*, row_number() OVER (ORDER BY fecha_crawl DESC NULLS FIRST, p_id) AS position,
         translate(replace(replace(string_split(lower(poblacion), ', ')[-1], ' ', ''), '''', ''),
                   'àáâäãèéêëìíîïòóôöõùúûüçñÀÁÂÄÃÈÉÊËÌÍÎÏÒÓÔÖÕÙÚÛÜÇÑ’',
                   'aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN''') AS town_key
  FROM listing_snapshot s
  QUALIFY position <= 20
), valued AS (
  SELECT k.*,
         CAST(trunc(CAST(k.metros AS DOUBLE) * r.rate) AS BIGINT) AS alquiler,
         CAST(k.precio AS BIGINT) + CAST(trunc(CAST(k.precio AS DOUBLE) * 0.1::DOUBLE) AS BIGINT) + 7200 AS total_compra
  FROM ranked k LEFT JOIN rent_rates r USING (town_key)
)
SELECT CAST(position AS INTEGER) AS position, p_id, nombre, fecha_crawl, precio, metros, poblacion, url, estatus,
       round_even(CAST(alquiler * 12 AS DOUBLE) / CAST(total_compra AS DOUBLE) * 100.0, 1) + 0.0 AS r_bruta_pct,
       CAST(ceil((SELECT count(*) FROM listing_snapshot) / 20.0) AS BIGINT) AS total_pages
FROM valued
