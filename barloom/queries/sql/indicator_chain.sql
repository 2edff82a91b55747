-- The scaled close and thirteen indicators of every bar.
-- with panel_prices as prices
-- with price_indicators
SELECT * EXCLUDE (filled, price_rise, pct_chg) RENAME (moment AS date, x AS scaled_close) FROM price_indicators
