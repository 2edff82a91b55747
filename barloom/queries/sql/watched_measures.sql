-- The watch list's bars under plain measure names.
-- with watched_bars
SELECT ticker, date, COLUMNS('adj_(.*)') AS "\1" FROM watched_bars
