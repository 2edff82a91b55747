-- The scaled close, its return and the same-day label.
-- with panel_prices as prices
-- with price_indicators
SELECT ticker, moment AS date, x AS scaled_close, pct_chg AS adj_close_pct_chg, price_rise FROM price_indicators
