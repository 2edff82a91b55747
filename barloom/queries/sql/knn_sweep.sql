-- The scores of every k, for tickers with both classes on both sides of the split.
-- with neighbour_calls as calls
-- with call_scores
-- with train_test_split
SELECT *
FROM call_scores
WHERE ticker IN (SELECT ticker FROM train_test_split GROUP BY ticker HAVING count(DISTINCT (is_test, price_rise)) = 4)
