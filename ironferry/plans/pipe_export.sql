-- Every non-empty lake line in pipe-delimited form. (DuckDB)
SELECT file_path, line_no, table_name,
       array_to_string([CASE WHEN regexp_matches(cell, '[|"]') THEN '"' || replace(cell, '"', '""') || '"' ELSE cell END
                        FOR cell IN string_split(line, chr(9))], '|') AS pipe_line
FROM lake_lines
WHERE line <> ''
