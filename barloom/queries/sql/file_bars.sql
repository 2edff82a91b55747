-- The bars in the accepted lines.
-- with file_lines
SELECT
    ticker,
    date,
    numbers[list_position(names, 'open')] AS open,
    numbers[list_position(names, 'high')] AS high,
    numbers[list_position(names, 'low')] AS low,
    numbers[list_position(names, 'close')] AS close,
    numbers[list_position(names, 'volume')] AS volume
FROM (
    SELECT
        *,
        [
            CASE WHEN regexp_full_match(field, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(TRY_CAST(field AS DOUBLE)) THEN TRY_CAST(field AS DOUBLE)
            END
            FOR field IN fields[2:]
        ] AS numbers
    FROM file_lines
    WHERE reason IS NULL
)
