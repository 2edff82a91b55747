-- The stochastic oscillator of the scaled close.
-- with indicator_chain
SELECT ticker, date, k_indicator, k_signal, k_crossover FROM indicator_chain
