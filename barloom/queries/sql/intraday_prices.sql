-- The close of every distinct intraday bar.
SELECT DISTINCT ticker, bar_time AS moment, CASE WHEN isfinite(close) THEN close END AS price FROM intraday_bars
