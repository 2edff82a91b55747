-- The measures scaled over the whole panel.
-- with current_bars
SELECT
    ticker,
    date,
    (COLUMNS('adj_.*') - min(COLUMNS('adj_.*')) OVER ())
        / nullif(max(COLUMNS('adj_.*')) OVER () - min(COLUMNS('adj_.*')) OVER (), 0)
FROM current_bars
