-- The complete feature rows of "bars" (ticker, date, open, high, low, close, volume).
-- with closing_prices as prices
-- with price_indicators
-- with market_context
WITH scaled AS (
    SELECT
        ticker,
        date,
        (COLUMNS(* EXCLUDE (ticker, date)) - min(COLUMNS(* EXCLUDE (ticker, date))) OVER own) / nullif(
            max(COLUMNS(* EXCLUDE (ticker, date))) OVER own - min(COLUMNS(* EXCLUDE (ticker, date))) OVER own, 0
        )
    FROM bars
    WINDOW own AS (PARTITION BY ticker)
),
joined AS (
    SELECT *
    FROM scaled
    JOIN (SELECT * EXCLUDE (x, filled) RENAME (moment AS date) FROM price_indicators) USING (ticker, date)
    LEFT JOIN market_context USING (date)
),
filled AS (
    SELECT
        ticker,
        date,
        last_value(COLUMNS(* EXCLUDE (ticker, date, price_rise)) IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date),
        price_rise
    FROM joined
)
SELECT * FROM filled WHERE COLUMNS(*) IS NOT NULL
