-- The ROC curves of hard predictions, point by point.
-- with metrics_report
SELECT
    model,
    ticker,
    (generate_subscripts(coalesce(fpr, tpr), 1) - 1)::INTEGER AS point,
    unnest(fpr) AS fpr,
    unnest(tpr) AS tpr,
    auc
FROM metrics_report
