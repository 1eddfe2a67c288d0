-- over: ledger
-- The streamed ledger ends equal to the batch expense ledger.
SELECT file_id, line_no, source_dir, source_file, signed_amount, description_clean, category, category_group FROM ledger
