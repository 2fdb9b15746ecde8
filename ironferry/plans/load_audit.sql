-- The audit of every load file, with the baseline carried load by load. (DuckDB)
WITH RECURSIVE named AS (
    SELECT DISTINCT file_path, size_bytes, landed_at,
           regexp_extract(
               file_path,
               '^((?:.*/)?processed)/(([^-_/]+)_([^-_/]+)_([^-/]+)_([0-9]{8})-[0-9]{6})(?:-([0-9]{1,6}))?\.tab$',
               ['folder', 'load_name', 'company', 'feed', 'trailer_id', 'run_day', 'chunk']) AS name
    FROM landed_files),
load_files AS (
    SELECT file_path, size_bytes, landed_at, name.folder, name.load_name, name.company, name.feed, name.trailer_id,
           try_strptime(name.run_day, '%Y%m%d')::DATE AS run_date, nullif(name.chunk, '')::INTEGER AS chunk
    FROM named WHERE run_date IS NOT NULL),
loads AS (
    SELECT folder, load_name, run_date, sum(size_bytes)::BIGINT AS total_size,
           dense_rank() OVER (ORDER BY folder, company, feed, trailer_id) AS series,
           row_number() OVER (PARTITION BY folder, company, feed, trailer_id ORDER BY load_name) AS place
    FROM load_files GROUP BY folder, company, feed, trailer_id, load_name, run_date),
baselines (series, place, size, day) AS (
    SELECT series, place, 0::BIGINT, NULL::DATE FROM loads WHERE place = 1
    UNION ALL
    SELECT series, place + 1,
           CASE WHEN total_size > 0 AND 11 * total_size < 10 * size THEN size ELSE total_size END,
           CASE WHEN total_size > 0 AND 11 * total_size < 10 * size THEN day ELSE run_date END
    FROM baselines JOIN loads USING (series, place))
SELECT file_path, company, feed, trailer_id, run_date, chunk IS NOT NULL AS chunked, coalesce(chunk, 0) AS chunk_index,
       size_bytes AS file_size, total_size,
       CASE WHEN total_size = 0 THEN 0 ELSE (total_size - size) * 100 / total_size END AS size_diff_pct,
       total_size > 0 AND 11 * total_size < 10 * size AS partial_load,
       run_date < strptime(setting_value, '%m/%d/%Y')::DATE AS include_flag,
       run_date IS NOT DISTINCT FROM day AS duplicate_flag
FROM load_files
JOIN loads USING (folder, load_name, run_date)
JOIN baselines USING (series, place)
LEFT JOIN (FROM lake_settings WHERE setting = 'cutoff') ON applies_to = company
