-- The split's rows with their 22 features as one list.
-- with watchlist_split
SELECT ticker, date, price_rise, is_test, [*COLUMNS(* EXCLUDE (ticker, date, price_rise, is_test))] AS vector
FROM watchlist_split
