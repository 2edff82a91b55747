-- The bars filled forward, without those that stay incomplete.
-- with current_bars
SELECT *
FROM (
    SELECT
        ticker,
        date,
        last_value(COLUMNS('adj_.*') IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date),
        (5 - list_count([adj_open, adj_high, adj_low, adj_close, adj_volume]))::INTEGER AS filled_values
    FROM current_bars
)
WHERE COLUMNS(*) IS NOT NULL
