-- The copybook lines that open a record type. (DuckDB)
WITH documents AS (
    SELECT file_path, regexp_split_to_array(body, '\r?\n') AS lines
    FROM copybooks WHERE right(file_path, 4) IN ('.txt', '.TXT')),
code_lines AS (
    SELECT file_path, generate_subscripts(lines, 1)::INTEGER AS line_no, trim(substring(unnest(lines), 7, 66)) AS code
    FROM documents)
SELECT file_path, line_no, left(regexp_extract(file_path, '[^/]*$'), -4) AS copybook_name,
       regexp_extract_all(code, '^0[12]\s+TRLR([^\s-]*)-', 1)[1] AS trailer_id
FROM code_lines
WHERE regexp_matches(code, '^0[12]\s+TRLR') AND NOT contains(code, ' PIC ')
