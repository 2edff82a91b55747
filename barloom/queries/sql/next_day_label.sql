-- The move from each bar to the ticker's next.
-- with padded_closes
SELECT
    ticker,
    date,
    lead(date) OVER days AS next_date,
    lead(price) OVER days / nullif(price, 0) - 1 AS next_return,
    coalesce(lead(price) OVER days > price, false)::INTEGER AS next_rise
FROM padded_closes
WINDOW days AS (PARTITION BY ticker ORDER BY date)
QUALIFY next_date IS NOT NULL
