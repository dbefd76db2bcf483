-- Stored towns whose rent-rate key has no rate, with their listing counts.
WITH keyed AS (
  SELECT poblacion, count(*) AS n,
         translate(replace(replace(string_split(lower(poblacion), ', ')[-1], ' ', ''), '''', ''),
                   'àáâäãèéêëìíîïòóôöõùúûüçñÀÁÂÄÃÈÉÊËÌÍÎÏÒÓÔÖÕÙÚÛÜÇÑ’',
                   'aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN''') AS town_key
  FROM listing_snapshot GROUP BY poblacion
)
SELECT poblacion, town_key, n FROM keyed
WHERE town_key NOT IN (SELECT town_key FROM rent_rates)
