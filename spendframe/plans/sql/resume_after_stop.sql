-- over: ledger
-- The resumed day-by-day ledger ends equal to the batch expense ledger.
SELECT file_id, line_no, source_dir, source_file, signed_amount, category, category_group FROM ledger
