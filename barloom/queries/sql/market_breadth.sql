-- Each date across all tickers.
-- with panel_prices as prices
-- with price_indicators
SELECT
    moment AS date,
    count(*) AS tickers,
    count(*) FILTER (price_rise = 1) AS risers,
    count(sma_100) AS with_sma_100,
    count(*) FILTER (x - sma_100 > 1e-6) AS above_sma_100,
    avg(rsi) AS mean_rsi
FROM price_indicators
GROUP BY moment
