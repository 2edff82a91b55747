-- The latest version of each bar.
-- with bar_versions
SELECT *
FROM bar_versions
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC) = 1
