-- over: ledger
-- Dense position of every expense row in path, file and line order.
SELECT file_id, line_no,
       row_number() OVER (ORDER BY (source_dir || '/' || source_file) COLLATE "C", file_id, line_no) - 1 AS row_index
FROM ledger
