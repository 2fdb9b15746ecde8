-- The lines of parameter documents that have a hyphen outside a bucket or folder entry. (DuckDB)
WITH documents AS (
    SELECT file_path, regexp_split_to_array(body, '\r?\n') AS lines
    FROM config_files WHERE regexp_matches(file_path, '(^|/)(processing|cobol_parsing)_params_[^/]*\.json$'))
SELECT *
FROM (SELECT file_path, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line FROM documents)
WHERE contains(line, '-') AND NOT regexp_matches(line, '^\s*"Previous(Bucket|Folder)":')
