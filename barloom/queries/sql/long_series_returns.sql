-- The scaled, filled close of every intraday bar, with its return and label.
-- with intraday_prices as prices
-- with price_indicators
SELECT ticker, moment AS bar_time, filled AS filled_close, pct_chg AS close_pct_chg, price_rise FROM price_indicators
