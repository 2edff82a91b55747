-- The feature table of the listed tickers.
-- with listed_bars as bars
-- with feature_table
SELECT * RENAME (pct_chg AS close_pct_chg) FROM feature_table
