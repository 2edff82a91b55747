-- The simple moving averages of the scaled close.
-- with indicator_chain
SELECT ticker, date, sma_5, sma_20, sma_100 FROM indicator_chain
