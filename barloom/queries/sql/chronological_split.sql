-- Next-day labels, with each ticker's latest 40% as test rows.
-- with watchlist_features
SELECT
    *,
    row_number() OVER (PARTITION BY ticker ORDER BY date DESC)
        <= ceil(2 * count(*) OVER (PARTITION BY ticker) / 5) AS is_test
FROM (
    SELECT ticker, date, lead(price_rise) OVER (PARTITION BY ticker ORDER BY date) AS next_rise FROM watchlist_features
)
WHERE next_rise IS NOT NULL
