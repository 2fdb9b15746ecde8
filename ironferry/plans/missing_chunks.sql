-- The chunked loads that lack a chunk below their highest one. (DuckDB)
WITH named AS (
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
    SELECT folder, load_name, count(*)::INTEGER AS chunk_files, max(chunk) AS last_chunk
    FROM load_files WHERE chunk IS NOT NULL GROUP BY ALL),
expected AS (SELECT *, unnest(range(1, last_chunk))::INTEGER AS chunk FROM loads)
SELECT folder, load_name, chunk_files, last_chunk, list(chunk ORDER BY chunk) AS missing
FROM expected ANTI JOIN load_files USING (folder, load_name, chunk)
GROUP BY ALL
