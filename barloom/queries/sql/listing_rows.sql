-- The rows of both company lists that have a symbol.
SELECT symbol, sector, 'nyse' AS exchange FROM nyse_listing WHERE symbol <> ''
UNION ALL
SELECT symbol, sector, 'nasd' FROM nasd_listing WHERE symbol <> ''
