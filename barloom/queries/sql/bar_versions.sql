-- Every distinct version of a bar, with non-finite values as NULL.
SELECT DISTINCT
    ticker,
    date,
    CASE WHEN isfinite(adj_open) THEN adj_open END AS adj_open,
    CASE WHEN isfinite(adj_high) THEN adj_high END AS adj_high,
    CASE WHEN isfinite(adj_low) THEN adj_low END AS adj_low,
    CASE WHEN isfinite(adj_close) THEN adj_close END AS adj_close,
    CASE WHEN isfinite(adj_volume) THEN adj_volume END AS adj_volume,
    fetched_at
FROM daily_bars
