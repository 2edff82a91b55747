-- The relative strength index of the scaled close.
-- with indicator_chain
SELECT ticker, date, rsi FROM indicator_chain
