-- Why each listed symbol and data file does or does not reach the study.
-- with listing_rows
-- with file_headers
-- with file_bars
-- with listed_features
SELECT
    ticker,
    CASE
        WHEN ticker NOT IN (SELECT ticker FROM file_headers WHERE ticker IS NOT NULL) THEN 'no_file'
        WHEN ticker NOT IN (SELECT symbol FROM listing_rows) THEN 'not_listed'
        WHEN bars = 0 THEN 'no_bars'
        WHEN bars < 100 THEN 'too_short'
        WHEN feature_rows = 0 THEN 'no_features'
        ELSE 'usable'
    END AS status,
    bars,
    feature_rows
FROM (
    SELECT
        ticker,
        (SELECT count(*) FROM file_bars WHERE file_bars.ticker = known.ticker) AS bars,
        (SELECT count(*) FROM listed_features WHERE listed_features.ticker = known.ticker) AS feature_rows
    FROM (SELECT symbol AS ticker FROM listing_rows UNION SELECT ticker FROM file_headers) AS known
    WHERE ticker IS NOT NULL
)
