-- Pearson's coefficient for every pair among the features and the label.
-- with listed_features
WITH cells AS (
    UNPIVOT (SELECT * REPLACE (price_rise::DOUBLE AS price_rise) FROM listed_features)
    ON COLUMNS(* EXCLUDE (ticker, date)) INTO NAME name VALUE value
)
SELECT a.name AS column_a, b.name AS column_b, nullif(corr(a.value, b.value), 'NaN') AS correlation, count(*) AS n
FROM cells AS a
JOIN cells AS b ON a.ticker = b.ticker AND a.date = b.date AND a.name < b.name
GROUP BY a.name, b.name
