-- The measures scaled over each ticker's history.
-- with current_bars
SELECT
    ticker,
    date,
    (COLUMNS('adj_.*') - min(COLUMNS('adj_.*')) OVER own)
        / nullif(max(COLUMNS('adj_.*')) OVER own - min(COLUMNS('adj_.*')) OVER own, 0)
FROM current_bars
WINDOW own AS (PARTITION BY ticker)
