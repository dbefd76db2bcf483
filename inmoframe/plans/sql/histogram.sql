-- Thirty equal-width bins of bedroom counts over all stored listings, empty bins included.
WITH v AS (SELECT CAST(habitaciones AS DOUBLE) AS v FROM listing_snapshot WHERE habitaciones IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS cnt FROM v),
b AS (
  SELECT CASE WHEN s.lo = s.hi THEN 1
              ELSE least(CAST(floor((v.v - s.lo) / ((s.hi - s.lo) / 30.0)) AS BIGINT) + 1, 30) END AS bin
  FROM v, s
),
counts AS (SELECT bin, count(*) AS n FROM b GROUP BY bin),
grid AS (
  SELECT CAST(g.bin AS INTEGER) AS bin, s.lo, s.hi
  FROM range(1, 31) AS g(bin), s
  WHERE s.cnt > 0 AND (s.lo < s.hi OR g.bin = 1)
)
SELECT grid.bin,
       CASE WHEN lo = hi THEN lo ELSE lo + (grid.bin - 1) * ((hi - lo) / 30.0) END AS bin_lo,
       CASE WHEN lo = hi THEN hi ELSE lo + grid.bin * ((hi - lo) / 30.0) END AS bin_hi,
       CAST(coalesce(counts.n, 0) AS BIGINT) AS n
FROM grid LEFT JOIN counts ON counts.bin = grid.bin
