-- The rejected files and lines.
-- with file_headers
-- with file_lines
SELECT file_name, 0 AS line_no, reason, NULL::VARCHAR AS line FROM file_headers WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, reason, line FROM file_lines WHERE reason IS NOT NULL
