-- Each model's scores across tickers.
-- with call_results
SELECT
    model,
    metric,
    count(value) AS tickers,
    avg(value) AS mean_value,
    median(value) AS median_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM call_results UNPIVOT INCLUDE NULLS (value FOR metric IN (auc, f1, accuracy, precision, recall, ks_stat))
GROUP BY model, metric
