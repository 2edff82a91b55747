-- Each ticker's repeats, superseded versions and faulty bars.
-- with current_bars
SELECT
    ticker,
    raw_rows,
    raw_rows - versions AS repeated_rows,
    versions - count(*) AS superseded_rows,
    count(*) AS bars,
    min(date) AS first_date,
    max(date) AS last_date,
    count(*) FILTER (
        adj_open IS NULL OR adj_high IS NULL OR adj_low IS NULL OR adj_close IS NULL OR adj_volume IS NULL
    ) AS incomplete_bars,
    count(*) FILTER (adj_open <= 0 OR adj_high <= 0 OR adj_low <= 0 OR adj_close <= 0) AS nonpositive_bars,
    count(*) FILTER (adj_high < adj_low) AS inverted_bars
FROM current_bars
JOIN (
    SELECT ticker, count(*) AS raw_rows, count(DISTINCT (date, fetched_at)) AS versions FROM daily_bars GROUP BY ticker
) USING (ticker)
GROUP BY ticker, raw_rows, versions
