-- The stored snapshot, every row and column as stored.
SELECT * FROM listing_snapshot
