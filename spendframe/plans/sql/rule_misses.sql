-- over: ledger
-- Expense rows no keyword matched, with their position and the reason.
WITH ix AS (
    SELECT *, row_number() OVER (ORDER BY (source_dir || '/' || source_file) COLLATE "C", file_id, line_no) - 1 AS row_index
    FROM ledger
)
SELECT source_dir, source_file, row_index, coalesce(description, '') AS description, existing_category,
       category_group AS final_category,
       CASE WHEN coalesce(description, '') = '' THEN 'empty_description' ELSE 'no_keyword_match' END AS reason
FROM ix WHERE matched_category IS NULL
