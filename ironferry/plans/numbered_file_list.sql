-- Every landed file with its running number and the total. (DuckDB)
SELECT file_path, row_number() OVER (ORDER BY file_path) AS file_no,
       regexp_extract(file_path, '[^/]*$') AS file_name, count(*) OVER () AS total_files
FROM (SELECT DISTINCT file_path FROM landed_files)
