-- The advertised search with default limits over every town that has a rent rate.
WITH keyed AS (
  SELECT s.*,
         translate(replace(replace(string_split(lower(poblacion), ', ')[-1], ' ', ''), '''', ''),
                   'àáâäãèéêëìíîïòóôöõùúûüçñÀÁÂÄÃÈÉÊËÌÍÎÏÒÓÔÖÕÙÚÛÜÇÑ’',
                   'aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN''') AS town_key
  FROM listing_snapshot s
)
SELECT p_id, nombre, fecha_crawl, precio, metros, habitaciones, planta, ascensor, poblacion, town_key, url, estatus
FROM keyed
WHERE town_key IN (SELECT town_key FROM rent_rates)
  AND precio <= 120000 AND habitaciones >= 2 AND planta >= 1
