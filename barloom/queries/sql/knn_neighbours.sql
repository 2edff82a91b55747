-- Each test row's nearest training rows.
-- with ranked_neighbours
SELECT ticker, date, rank, neighbour_date, neighbour_rise, distance FROM ranked_neighbours WHERE is_test
