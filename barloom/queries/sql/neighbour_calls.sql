-- Each test row's call for every k.
-- with ranked_neighbours
SELECT ticker, rank AS k, price_rise AS actual, prediction AS predicted FROM ranked_neighbours WHERE is_test
