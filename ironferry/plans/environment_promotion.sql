-- Each file's path in the test environment, and whether that path is taken. (DuckDB)
WITH planned AS (
    SELECT file_path, regexp_replace(file_path, 'PROD_([^/]*)$', 'TEST_\1') AS new_path FROM config_files)
SELECT file_path, new_path, new_path <> file_path AS renamed,
       new_path <> file_path
           AND (new_path IN (SELECT file_path FROM config_files) OR count(*) OVER (PARTITION BY new_path) > 1)
           AS collides
FROM planned
