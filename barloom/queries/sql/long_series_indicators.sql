-- The rolling indicators of every intraday bar.
-- with intraday_prices as prices
-- with price_indicators
SELECT
    ticker,
    moment AS bar_time,
    sma_5,
    sma_20,
    sma_100,
    bb_lower_band,
    bb_upper_band,
    k_indicator,
    k_signal,
    k_crossover,
    rsi
FROM price_indicators
