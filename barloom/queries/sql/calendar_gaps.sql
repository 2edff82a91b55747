-- The trading days between each ticker's consecutive dates.
SELECT ticker, last_seen, next_seen, count(*)::INTEGER AS missed_days
FROM (
    SELECT ticker, date AS last_seen, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS next_seen
    FROM (SELECT DISTINCT ticker, date FROM daily_bars)
)
JOIN (SELECT DISTINCT date FROM index_quotes WHERE symbol IN ('SPY', '^VIX')) ON date > last_seen AND date < next_seen
GROUP BY ticker, last_seen, next_seen
