-- The 100 most recently crawled listings, NULL dates first, ties by id.
SELECT CAST(row_number() OVER (ORDER BY fecha_crawl DESC NULLS FIRST, p_id) AS INTEGER) AS rank,
       p_id, nombre, fecha_crawl, precio, metros, poblacion, url, estatus
FROM listing_snapshot
ORDER BY fecha_crawl DESC NULLS FIRST, p_id
LIMIT 100
