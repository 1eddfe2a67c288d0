-- Discovered inputs that cannot be loaded, with the reason.
WITH args AS (
    SELECT DISTINCT run_id, arg_no, input_path, rtrim(input_path, '/') AS folder FROM run_requests
),
expanded AS (
    SELECT a.run_id, a.arg_no, f.path FROM args a JOIN export_files f ON starts_with(f.path, a.folder || '/')
),
direct AS (
    SELECT a.run_id, a.arg_no, a.input_path AS path FROM args a
    WHERE NOT EXISTS (SELECT 1 FROM export_files f WHERE starts_with(f.path, a.folder || '/'))
),
kept AS (
    SELECT DISTINCT run_id, path FROM (SELECT * FROM expanded UNION ALL SELECT * FROM direct)
    WHERE ends_with(lower(trim(regexp_extract(path, '[^/]*$'))), '.csv')
      AND NOT list_contains(string_split(path, '/')[1:-1], 'expenses_outputs')
)
SELECT k.run_id, k.path,
       CASE WHEN f.path IS NULL THEN 'missing' WHEN f.length = 0 THEN 'empty' WHEN f.content IS NULL THEN 'unreadable' END AS reason
FROM kept k LEFT JOIN export_files f ON f.path = k.path
WHERE f.path IS NULL OR f.length = 0 OR f.content IS NULL
