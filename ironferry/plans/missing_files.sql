-- The file names that only one release has. (DuckDB)
WITH files AS (
    SELECT left(file_path, 3) AS side, regexp_extract(file_path, '[^/]*$') AS file_name
    FROM copybooks WHERE left(file_path, 4) IN ('old/', 'new/')),
releases AS (SELECT side, count(*) AS side_files, count(DISTINCT file_name) AS side_names FROM files GROUP BY ALL),
alone AS (
    SELECT file_name, min(side) AS side, count(*) AS copies FROM files GROUP BY ALL HAVING count(DISTINCT side) = 1)
SELECT file_name, side, copies, side_files, side_names FROM alone JOIN releases USING (side)
