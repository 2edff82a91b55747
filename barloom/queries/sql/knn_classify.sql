-- Each test row's vote among its five nearest training rows.
-- with ranked_neighbours
SELECT ticker, date, price_rise, rank AS k, up_votes, prediction
FROM ranked_neighbours
WHERE is_test AND rank <= 5
QUALIFY rank = max(rank) OVER (PARTITION BY ticker, date)
