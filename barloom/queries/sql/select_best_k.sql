-- The last k whose F1 and AUC both beat those held before it.
-- with knn_sweep
WITH RECURSIVE sweep AS MATERIALIZED (SELECT * FROM knn_sweep),
held AS (
    SELECT DISTINCT ticker, 0 AS k, 0::DOUBLE AS f1, 0::DOUBLE AS auc FROM sweep
    UNION ALL
    SELECT sweep.ticker, min(sweep.k), arg_min(sweep.f1, sweep.k), arg_min(sweep.auc, sweep.k)
    FROM held
    JOIN sweep ON sweep.ticker = held.ticker AND sweep.k > held.k AND sweep.f1 > held.f1 AND sweep.auc > held.auc
    GROUP BY sweep.ticker
)
SELECT ticker, nullif(max(k), 0) AS best_k, nullif(max(f1), 0) AS f1, nullif(max(auc), 0) AS auc
FROM held
GROUP BY ticker
