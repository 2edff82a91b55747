-- Each bar's return, change, gain and loss.
-- with padded_closes
SELECT
    ticker,
    date,
    price / nullif(lag(price) OVER days, 0) - 1 AS pct_chg,
    adj_close - lag(adj_close) OVER days AS change,
    (abs(change) + change) / 2 AS gain,
    (abs(change) - change) / 2 AS loss
FROM padded_closes
WINDOW days AS (PARTITION BY ticker ORDER BY date)
