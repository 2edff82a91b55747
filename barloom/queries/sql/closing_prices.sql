-- The close of every row of "bars".
SELECT ticker, date AS moment, close AS price FROM bars
