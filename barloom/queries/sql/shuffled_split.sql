-- The rows of "features", with the first 40% of each ticker by digest as test rows.
SELECT
    *,
    row_number() OVER (PARTITION BY ticker ORDER BY md5('123|' || ticker || '|' || strftime(date, '%Y-%m-%d')), date)
        <= ceil(2 * count(*) OVER (PARTITION BY ticker) / 5) AS is_test
FROM features
