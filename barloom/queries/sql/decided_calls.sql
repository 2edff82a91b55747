-- Each logged call once, if its outcome and prediction are 0 or 1.
SELECT DISTINCT ON (call_id) model, ticker, actual, predicted
FROM direction_calls
WHERE actual IN (0, 1) AND predicted IN (0, 1)
