-- The 20 best results.
-- with call_results
SELECT
    row_number() OVER (ORDER BY f1 DESC, auc DESC NULLS LAST, ticker, model)::INTEGER AS position,
    model,
    ticker,
    n AS calls,
    f1,
    auc
FROM call_results
QUALIFY position <= 20
