-- How each ticker's bars in the vendor's panel and in its file overlap and disagree.
-- with current_bars
-- with file_bars
SELECT
    ticker,
    count(v.date) AS vendor_bars,
    count(f.date) AS file_bars,
    count(*) FILTER (v.date = f.date) AS shared_days,
    count(*) FILTER (f.date IS NULL AND v.date BETWEEN first_filed AND last_filed) AS missing_in_file,
    count(*) FILTER (v.date IS NULL AND f.date BETWEEN first_sold AND last_sold) AS missing_at_vendor,
    count(*) FILTER (v.date = f.date AND list_bool_or([
        (pair[1] IS NULL) <> (pair[2] IS NULL) OR abs(pair[1] - pair[2]) > 0.005 + 1e-5 * abs(pair[2])
        FOR pair IN [
            [f.open, v.adj_open], [f.high, v.adj_high], [f.low, v.adj_low], [f.close, v.adj_close],
            [f.volume, v.adj_volume]
        ]
    ])) AS differing_days,
    max(abs(f.close - v.adj_close)) AS max_close_gap
FROM current_bars AS v
FULL JOIN file_bars AS f USING (ticker, date)
LEFT JOIN (SELECT ticker, min(date) AS first_sold, max(date) AS last_sold FROM current_bars GROUP BY ALL) USING (ticker)
LEFT JOIN (SELECT ticker, min(date) AS first_filed, max(date) AS last_filed FROM file_bars GROUP BY ALL) USING (ticker)
GROUP BY ticker
