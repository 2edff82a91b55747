-- The exponential means and MACD of the scaled close.
-- with indicator_chain
SELECT ticker, date, ewm_5, ewm_12, ewm_26, macd FROM indicator_chain
