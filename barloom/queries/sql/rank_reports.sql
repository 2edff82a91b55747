-- The results' ranks within their model and overall.
-- with call_results
SELECT
    model,
    ticker,
    f1,
    auc,
    row_number() OVER (PARTITION BY model ORDER BY f1 DESC, auc DESC NULLS LAST, ticker)::INTEGER AS model_rank,
    row_number() OVER (ORDER BY f1 DESC, auc DESC NULLS LAST, ticker, model)::INTEGER AS model_rank_overall
FROM call_results
