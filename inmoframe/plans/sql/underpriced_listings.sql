-- Listings priced per m2 below 0.8 times their town's lower median price per m2.
WITH priced AS (
  SELECT p_id, poblacion, CAST(precio AS DOUBLE) / CAST(metros AS DOUBLE) AS precio_m2
  FROM listing_snapshot WHERE precio IS NOT NULL AND metros > 0
), medians AS (
  SELECT poblacion, quantile_disc(precio_m2, 0.5) AS town_median FROM priced GROUP BY poblacion
)
SELECT p.p_id, p.poblacion, p.precio_m2, m.town_median, p.precio_m2 / m.town_median AS ratio
FROM priced p JOIN medians m USING (poblacion)
WHERE p.precio_m2 < 0.8 * m.town_median
