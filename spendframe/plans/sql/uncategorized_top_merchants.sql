-- over: ledger
-- The 100 most frequent merchants among unlabelled expense rows.
WITH per AS (
    SELECT description_clean, count(*) AS rows, CAST(sum(signed_amount) AS DECIMAL(28,4)) AS total_amount
    FROM ledger WHERE category = 'Uncategorized' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, total_amount, description_clean COLLATE "C") AS INTEGER) AS rank,
       description_clean, rows, total_amount
FROM per ORDER BY rows DESC, total_amount, description_clean COLLATE "C" LIMIT 100
