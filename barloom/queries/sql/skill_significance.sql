-- Fisher's one-sided test of every model and ticker, with Benjamini-Hochberg q-values within each model.
-- with call_results
SELECT
    model,
    ticker,
    calls,
    p_value,
    min(adjusted) OVER (PARTITION BY model ORDER BY p_value DESC) AS q_value,
    q_value <= 0.05 AS significant
FROM (
    SELECT
        *,
        p_value * count(*) OVER (PARTITION BY model) / count(*) OVER (PARTITION BY model ORDER BY p_value) AS adjusted
    FROM (
        SELECT
            model,
            ticker,
            n AS calls,
            least(1, list_sum([
                exp(
                    lgamma(tp + fp + 1) + lgamma(tn + fn + 1) + lgamma(tp + fn + 1) + lgamma(tn + fp + 1)
                    - lgamma(n + 1) - lgamma(tp + j + 1) - lgamma(tn + j + 1) - lgamma(fp - j + 1) - lgamma(fn - j + 1)
                )
                FOR j IN generate_series(0, least(fp, fn))
            ])) AS p_value
        FROM call_results
    )
)
