-- The listed tickers' bars from their files.
-- with file_bars
-- with listing_rows
SELECT * FROM file_bars WHERE ticker IN (SELECT symbol FROM listing_rows)
