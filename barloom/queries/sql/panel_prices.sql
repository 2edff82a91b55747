-- The adjusted close of every current bar.
-- with current_bars
SELECT ticker, date AS moment, adj_close AS price FROM current_bars
