-- over: ledger
-- The streamed per-source totals end equal to the batch source totals.
SELECT source_dir, source_file, count(*) AS rows, CAST(sum(signed_amount) AS DECIMAL(28,4)) AS total_amount
FROM ledger GROUP BY 1, 2
