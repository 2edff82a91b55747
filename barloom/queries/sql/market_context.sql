-- The scaled market series side by side.
-- with scaled_market_quotes as quotes
-- with quotes_side_by_side
SELECT * FROM quotes_side_by_side
