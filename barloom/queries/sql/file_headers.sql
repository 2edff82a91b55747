-- Each file's ticker, lines and header, and why the whole file is rejected, if it is.
SELECT
    file_name,
    nullif(regexp_extract(file_name, '(?s)^(.+)\.csv$', 1), '') AS ticker,
    string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
    string_split(lines[1], ',')[2:] AS names,
    CASE
        WHEN ticker IS NULL THEN 'not_csv'
        WHEN list_sort([name FOR name IN names IF name IN ('open', 'high', 'low', 'close', 'volume')])
            <> ['close', 'high', 'low', 'open', 'volume'] THEN 'bad_header'
    END AS reason
FROM ticker_files
