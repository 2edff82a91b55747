-- Trailing statistics of the unscaled close.
-- with current_bars
SELECT
    ticker,
    date,
    CASE WHEN count(adj_close) OVER last_21 = 21 THEN avg(adj_close) OVER last_21 END AS mean_21,
    CASE WHEN count(adj_close) OVER last_21 = 21 THEN list_stddev_samp(list(adj_close) OVER last_21) END AS std_21,
    CASE WHEN count(adj_close) OVER last_14 = 14 THEN min(adj_close) OVER last_14 END AS min_14,
    CASE WHEN count(adj_close) OVER last_14 = 14 THEN max(adj_close) OVER last_14 END AS max_14
FROM current_bars
WINDOW
    last_21 AS (PARTITION BY ticker ORDER BY date ROWS 20 PRECEDING),
    last_14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)
