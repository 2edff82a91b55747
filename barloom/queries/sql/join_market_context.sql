-- Every bar with the market context, filled from the ticker's own earlier bars.
-- with current_bars
-- with market_context
SELECT
    ticker,
    bar.date,
    adj_close,
    last_value(spy_adj_close IGNORE NULLS) OVER so_far AS spy_adj_close,
    last_value(vix_adj_close IGNORE NULLS) OVER so_far AS vix_adj_close,
    last_value(dtb3 IGNORE NULLS) OVER so_far AS dtb3,
    market.date IS NOT NULL AS market_day
FROM current_bars AS bar
LEFT JOIN market_context AS market ON bar.date = market.date
WINDOW so_far AS (PARTITION BY ticker ORDER BY bar.date)
