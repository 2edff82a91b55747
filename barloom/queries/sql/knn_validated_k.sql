-- The k with the best leave-one-out accuracy, and its accuracy on the test rows.
-- with ranked_neighbours
SELECT
    ticker,
    rank AS best_k,
    100 * avg((prediction = price_rise)::INTEGER) FILTER (NOT is_test) AS validation_accuracy,
    100 * avg((prediction = price_rise)::INTEGER) FILTER (is_test) AS test_accuracy
FROM ranked_neighbours
GROUP BY ticker, rank
HAVING validation_accuracy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY validation_accuracy DESC, rank) = 1
