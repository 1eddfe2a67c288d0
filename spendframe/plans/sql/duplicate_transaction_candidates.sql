-- over: ledger
-- Same holder, date, merchant and amount in two or more files.
SELECT owner_id, posted_date, description_clean, signed_amount, count(DISTINCT file_id) AS files, count(*) AS rows
FROM ledger WHERE posted_date IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT file_id) >= 2
