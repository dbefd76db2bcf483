-- Listings not crawled in the 30 days before the newest crawl, with whole days unseen.
WITH ref AS (SELECT max(fecha_crawl) AS r FROM listing_snapshot)
SELECT p_id, fecha_crawl, poblacion, precio,
       CAST(floor(date_diff('microsecond', fecha_crawl, r) / 86400000000.0) AS INTEGER) AS days_unseen
FROM listing_snapshot, ref
WHERE fecha_crawl < r - INTERVAL 30 DAY
