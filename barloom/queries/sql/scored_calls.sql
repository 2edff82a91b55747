-- Each logged call once, if it has an outcome and a finite score.
SELECT DISTINCT ON (call_id) model, ticker, actual, score
FROM direction_calls
WHERE actual IN (0, 1) AND isfinite(score)
