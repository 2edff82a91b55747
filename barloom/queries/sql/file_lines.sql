-- The non-empty data lines of the accepted files, and why a line is rejected, if it is.
-- with file_headers
SELECT
    * EXCLUDE (fault),
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN row_number() OVER (PARTITION BY file_name, fault, date ORDER BY line_no DESC) > 1 THEN 'superseded'
    END AS reason
FROM (
    SELECT
        *,
        string_split(line, ',') AS fields,
        CASE WHEN regexp_full_match(fields[1], '\d{4}-\d\d-\d\d') AND fields[1] >= '0001'
            THEN TRY_CAST(fields[1] AS DATE)
        END AS date,
        CASE WHEN len(fields) <> len(names) + 1 THEN 'field_count' WHEN date IS NULL THEN 'bad_date' END AS fault
    FROM (
        SELECT file_name, ticker, names, unnest(lines) AS line, generate_subscripts(lines, 1)::INTEGER AS line_no
        FROM file_headers
        WHERE reason IS NULL
    )
    WHERE line_no > 1 AND line <> ''
)
