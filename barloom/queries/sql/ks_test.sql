-- The two-sample Kolmogorov-Smirnov test of predictions against outcomes.
-- with call_results
SELECT model, ticker, n, ks_stat, ks_pvalue FROM call_results
