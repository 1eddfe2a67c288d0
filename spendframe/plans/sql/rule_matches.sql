-- over: ledger
-- Expense rows a keyword matched, with their position.
WITH ix AS (
    SELECT *, row_number() OVER (ORDER BY (source_dir || '/' || source_file) COLLATE "C", file_id, line_no) - 1 AS row_index
    FROM ledger
)
SELECT source_dir, source_file, row_index, description, matched_category, matched_keyword, category_group AS final_category
FROM ix WHERE matched_category IS NOT NULL
