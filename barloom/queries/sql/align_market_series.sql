-- The market series side by side, in their own units.
-- with market_quotes as quotes
-- with quotes_side_by_side
SELECT * FROM quotes_side_by_side
