-- The full performance records.
-- with call_results
SELECT
    model,
    ticker,
    [[tn, fp], [fn, tp]] AS confusion_matrix,
    CASE WHEN fp + tn = 0 THEN NULL WHEN tp + fp IN (0, n) THEN [0, 1] ELSE [0, fp / (fp + tn), 1] END AS fpr,
    CASE WHEN tp + fn = 0 THEN NULL WHEN tp + fp IN (0, n) THEN [0, 1] ELSE [0, tp / (tp + fn), 1] END AS tpr,
    auc,
    f1,
    accuracy,
    precision,
    recall,
    ks_stat,
    ks_pvalue
FROM call_results
