-- The 20 listings on the most distinct cards, with their share of all counted cards.
WITH cards AS (
  SELECT DISTINCT page_id, card_pos, url FROM card_sightings
), ids AS (
  SELECT TRY_CAST(seg AS BIGINT) AS p_id FROM (
    SELECT regexp_extract(regexp_replace(url, '/+$', ''), '[^/]*$') AS seg FROM cards WHERE url IS NOT NULL
  ) WHERE regexp_full_match(seg, '[+-]?[0-9]+')
), counts AS (
  SELECT p_id, count(*) AS cards FROM ids WHERE p_id IS NOT NULL GROUP BY p_id
)
SELECT CAST(row_number() OVER (ORDER BY cards DESC, p_id) AS INTEGER) AS rank, p_id, cards,
       cards / (SELECT sum(cards) FROM counts) AS share
FROM counts
ORDER BY cards DESC, p_id
LIMIT 20
