-- The AUC by the positives' rank sum, and the widest gap between the classes' distribution functions.
-- with scored_calls
SELECT
    model,
    ticker,
    positives,
    negatives,
    (sum(actual * middle_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS score_auc,
    max(abs(positives_up_to / nullif(positives, 0) - negatives_up_to / nullif(negatives, 0))) AS score_ks
FROM (
    SELECT
        *,
        count(*) FILTER (actual = 1) OVER pair AS positives,
        count(*) FILTER (actual = 0) OVER pair AS negatives,
        count(*) FILTER (actual = 1) OVER up_to AS positives_up_to,
        count(*) FILTER (actual = 0) OVER up_to AS negatives_up_to,
        (rank() OVER up_to + count(*) OVER up_to) / 2 AS middle_rank
    FROM scored_calls
    WINDOW pair AS (PARTITION BY model, ticker), up_to AS (PARTITION BY model, ticker ORDER BY score)
)
GROUP BY model, ticker, positives, negatives
