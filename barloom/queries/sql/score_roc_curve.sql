-- Each model's counts and rates at every distinct score.
-- with scored_calls
SELECT DISTINCT
    model,
    score AS threshold,
    count(*) FILTER (actual = 1) OVER at_or_above AS tp,
    count(*) FILTER (actual = 0) OVER at_or_above AS fp,
    tp / nullif(count(*) FILTER (actual = 1) OVER own, 0) AS tpr,
    fp / nullif(count(*) FILTER (actual = 0) OVER own, 0) AS fpr,
    100 * tp / (tp + fp) AS precision
FROM scored_calls
WINDOW own AS (PARTITION BY model), at_or_above AS (PARTITION BY model ORDER BY score DESC)
