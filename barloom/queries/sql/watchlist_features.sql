-- The feature table of the watch list.
-- with watched_measures as bars
-- with feature_table
SELECT * RENAME (
    open AS adj_open, high AS adj_high, low AS adj_low, close AS adj_close, volume AS adj_volume,
    pct_chg AS adj_close_pct_chg
)
FROM feature_table
