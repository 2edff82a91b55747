-- The watch list's bars in the study period.
-- with current_bars
SELECT * EXCLUDE (fetched_at)
FROM current_bars
WHERE date BETWEEN DATE '2000-01-01' AND DATE '2019-01-10' AND ticker IN (SELECT ticker FROM watchlist)
