-- Default-assumption buy-to-let metrics of every stored listing, in binary doubles.
WITH keyed AS (
  SELECT s.*,
         translate(replace(replace(string_split(lower(poblacion), ', ')[-1], ' ', ''), '''', ''),
                   'àáâäãèéêëìíîïòóôöõùúûüçñÀÁÂÄÃÈÉÊËÌÍÎÏÒÓÔÖÕÙÚÛÜÇÑ’',
                   'aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN''') AS town_key
  FROM listing_snapshot s
), base AS (
  SELECT k.p_id, k.town_key, r.rate,
         CAST(trunc(CAST(k.precio AS DOUBLE) * 0.1::DOUBLE) AS BIGINT) AS itp,
         CAST(1250 AS BIGINT) AS total_gastos,
         CAST(trunc(CAST(k.metros AS DOUBLE) * r.rate) AS BIGINT) AS alquiler,
         CAST(trunc(0.8::DOUBLE * CAST(k.precio AS DOUBLE)) AS BIGINT) AS hipoteca,
         CAST(k.precio AS BIGINT) AS precio
  FROM keyed k LEFT JOIN rent_rates r USING (town_key)
), costs AS (
  SELECT *, precio + itp + 7200 AS total_compra FROM base
), loan AS (
  SELECT *, total_compra - hipoteca AS a_aportar,
         CAST(hipoteca AS DOUBLE) * pow(1 + (2.5::DOUBLE / 100) / 12, 360::DOUBLE)
           / ((pow(1 + (2.5::DOUBLE / 100) / 12, 360::DOUBLE) - 1.0) / ((2.5::DOUBLE / 100) / 12)) AS cuota
  FROM costs
), split AS (
  SELECT *, (cuota * 12 * 30 - CAST(hipoteca AS DOUBLE)) / 360.0 AS cuota_intereses FROM loan
), returns AS (
  SELECT *, cuota - cuota_intereses AS cuota_amortizacion,
         CAST(alquiler * 12 AS DOUBLE) / CAST(total_compra AS DOUBLE) AS r_bruta,
         (CAST(alquiler * 12 AS DOUBLE) - CAST(total_gastos AS DOUBLE) - cuota_intereses * 12) / CAST(total_compra AS DOUBLE) AS r_neta,
         CAST(alquiler AS DOUBLE) - cuota - 1250.0 / 12 AS c_flow
  FROM split
)
SELECT p_id, town_key, rate, itp, total_compra, total_gastos, alquiler, hipoteca, a_aportar,
       cuota, cuota_intereses, cuota_amortizacion, r_bruta, r_neta, c_flow,
       (c_flow * 12) / CAST(a_aportar AS DOUBLE) AS c_oncash,
       (12 * (c_flow + cuota_amortizacion)) / CAST(a_aportar AS DOUBLE) AS roce
FROM returns
