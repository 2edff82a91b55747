-- The three market series in the study period, one row per series and date.
SELECT DISTINCT name, date, CASE WHEN isfinite(value) THEN value END AS value
FROM (
    SELECT symbol AS name, date, adj_close AS value FROM index_quotes WHERE symbol IN ('SPY', '^VIX')
    UNION ALL
    SELECT code, date, value / 100 FROM rate_quotes WHERE code = 'DTB3'
)
WHERE date BETWEEN DATE '2000-01-01' AND DATE '2019-01-10'
