-- Whether each of the six gauges is on, off or unknown on each bar.
-- with indicator_chain
SELECT
    ticker,
    date,
    unnest(['sma', 'macd', 'stochastic', 'rsi', 'upper_band', 'lower_band']) AS gauge,
    unnest([
        sma_20 - sma_100, macd, k_crossover, rsi - 0.5, scaled_close - bb_upper_band, bb_lower_band - scaled_close
    ]) > 1e-6 AS is_on
FROM indicator_chain
