-- The counts and scalar scores of every model and ticker in the log.
-- with decided_calls as calls
-- with call_scores
SELECT
    *,
    100 * (tp + tn) / n AS accuracy,
    coalesce(100 * tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(100 * tp / nullif(tp + fn, 0), 0) AS recall,
    h / n AS ks_stat,
    CASE WHEN h = 0 THEN 1 ELSE least(1, 2 * list_sum([
        pow(-1, j - 1) * exp(2 * lgamma(n + 1) - lgamma(n - j * h + 1) - lgamma(n + j * h + 1))
        FOR j IN generate_series(1, n // greatest(h, 1))
    ])) END AS ks_pvalue
FROM (SELECT *, tn + fp + fn + tp AS n, abs(fp - fn) AS h FROM call_scores)
