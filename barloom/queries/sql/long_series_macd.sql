-- The exponential means and MACD of every intraday bar.
-- with intraday_prices as prices
-- with price_indicators
SELECT ticker, moment AS bar_time, ewm_5, ewm_12, ewm_26, macd FROM price_indicators
