-- The confusion counts, F1 and AUC of "calls" (actual, predicted), grouped by all their other columns.
SELECT
    *,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    (tp * (tn + fp) + tn * (tp + fn)) / nullif(2 * (tp + fn) * (tn + fp), 0) AS auc
FROM (
    SELECT
        * EXCLUDE (actual, predicted),
        count(*) FILTER (actual = 0 AND predicted = 0) AS tn,
        count(*) FILTER (actual = 0 AND predicted = 1) AS fp,
        count(*) FILTER (actual = 1 AND predicted = 0) AS fn,
        count(*) FILTER (actual = 1 AND predicted = 1) AS tp
    FROM calls
    GROUP BY ALL
)
