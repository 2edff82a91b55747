-- The Bollinger bands of the scaled close.
-- with indicator_chain
SELECT ticker, date, bb_lower_band, bb_upper_band FROM indicator_chain
