-- What copybooks, registry and configuration store lack of each other. (DuckDB)
WITH named AS (SELECT file_path, left(regexp_extract(file_path, '[^/]*$'), -4) AS name FROM copybooks)
SELECT 'unregistered' AS gap, file_path AS subject, name AS detail
FROM named WHERE name NOT IN (SELECT copybook_name FROM feed_registry)
UNION ALL
SELECT 'no_copybook', copybook_name, kind FROM feed_registry WHERE copybook_name NOT IN (SELECT name FROM named)
UNION ALL
SELECT 'no_params', copybook_name, params_path
FROM feed_registry WHERE params_path IS NOT NULL AND params_path NOT IN (SELECT file_path FROM config_files)
