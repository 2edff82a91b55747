-- What the exported file of each ticker holds.
-- with current_bars
SELECT
    ticker || '.csv' AS file_name,
    count(*) AS data_lines,
    min(date) AS first_date,
    max(date) AS last_date,
    last(adj_close ORDER BY date) AS last_close,
    sum(5 - list_count([adj_open, adj_high, adj_low, adj_close, adj_volume]))::BIGINT AS empty_fields
FROM current_bars
WHERE strlen(ticker) BETWEEN 1 AND 200 AND NOT regexp_matches(ticker, '[/\p{Cc}]')
GROUP BY ticker
