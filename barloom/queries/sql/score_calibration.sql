-- Each model's mean score and rate of rises in ten bands of score.
-- with scored_calls
SELECT
    model,
    least(10, floor(chance * 10) + 1)::INTEGER AS band,
    count(*) AS calls,
    avg(chance) AS mean_score,
    avg(actual) AS rise_rate,
    avg((chance - actual) ** 2) AS brier
FROM (SELECT *, CASE WHEN score < 0 THEN 0 WHEN score > 1 THEN 1 ELSE score END AS chance FROM scored_calls)
GROUP BY model, band
