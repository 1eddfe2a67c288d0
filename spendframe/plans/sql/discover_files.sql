-- CSV inputs of every run in first-seen order: folders expand to the listed files below them.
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
c AS (
    SELECT * FROM expanded UNION ALL SELECT * FROM direct
),
kept AS (
    SELECT run_id, path, min(arg_no) AS arg_no FROM c
    WHERE ends_with(lower(trim(regexp_extract(path, '[^/]*$'))), '.csv')
      AND NOT list_contains(string_split(path, '/')[1:-1], 'expenses_outputs')
    GROUP BY run_id, path
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY arg_no, path COLLATE "C") AS position, path FROM kept
