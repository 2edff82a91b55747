-- Each market series scaled on its own calendar.
-- with market_quotes
SELECT name, date, (value - min(value) OVER own) / nullif(max(value) OVER own - min(value) OVER own, 0) AS value
FROM market_quotes
WINDOW own AS (PARTITION BY name)
