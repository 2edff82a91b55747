-- The bars whose direction differs between the first and the latest versions of the closes.
-- with bar_versions
SELECT
    ticker,
    date,
    first_close,
    current_close,
    coalesce(first_close > last_value(first_close IGNORE NULLS) OVER earlier, false)::INTEGER AS first_rise,
    coalesce(current_close > last_value(current_close IGNORE NULLS) OVER earlier, false)::INTEGER AS current_rise
FROM (
    SELECT
        ticker,
        date,
        first(adj_close ORDER BY fetched_at) AS first_close,
        last(adj_close ORDER BY fetched_at) AS current_close
    FROM bar_versions
    GROUP BY ticker, date
)
WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY first_rise <> current_rise
