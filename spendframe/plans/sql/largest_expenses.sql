-- over: ledger
-- The 100 largest single expense rows.
SELECT CAST(row_number() OVER (ORDER BY signed_amount, file_id, line_no) AS INTEGER) AS rank, file_id, line_no,
       source_dir, source_file, description_clean, category, signed_amount
FROM ledger ORDER BY signed_amount, file_id, line_no LIMIT 100
