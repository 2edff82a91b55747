-- Each bar's close, and as "price" the latest one present.
-- with current_bars
SELECT ticker, date, adj_close, last_value(adj_close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date) AS price
FROM current_bars
