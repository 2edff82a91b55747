-- The side of the split on which each feature row falls.
-- with watchlist_split
SELECT ticker, date, price_rise, is_test FROM watchlist_split
