-- Each date's five highest RSI values.
-- with indicator_chain
SELECT
    date,
    row_number() OVER (PARTITION BY date ORDER BY round(rsi, 10) DESC, ticker)::INTEGER AS position,
    ticker,
    rsi,
    macd,
    k_indicator
FROM indicator_chain
WHERE rsi IS NOT NULL
QUALIFY position <= 5
