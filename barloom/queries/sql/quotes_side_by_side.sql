-- The rows of "quotes" as three columns, on the dates of either index.
SELECT date, spy.value AS spy_adj_close, vix.value AS vix_adj_close, rate.value AS dtb3
FROM (SELECT * FROM quotes WHERE name = 'SPY') AS spy
FULL JOIN (SELECT * FROM quotes WHERE name = '^VIX') AS vix USING (date)
LEFT JOIN (SELECT * FROM quotes WHERE name = 'DTB3') AS rate USING (date)
