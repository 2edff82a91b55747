-- The measures scaled by the bounds of each ticker's earliest 60% of bars.
-- with current_bars
SELECT
    ticker,
    date,
    is_test,
    (COLUMNS('adj_.*') - min(COLUMNS('adj_.*')) FILTER (NOT is_test) OVER own) / nullif(
        max(COLUMNS('adj_.*')) FILTER (NOT is_test) OVER own - min(COLUMNS('adj_.*')) FILTER (NOT is_test) OVER own, 0
    )
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY ticker ORDER BY date DESC)
            <= ceil(2 * count(*) OVER (PARTITION BY ticker) / 5) AS is_test
    FROM current_bars
)
WINDOW own AS (PARTITION BY ticker)
