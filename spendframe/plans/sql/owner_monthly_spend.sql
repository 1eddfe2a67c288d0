-- over: ledger
-- Rows and spend per account holder, month and group.
SELECT owner_id, strftime(posted_date, '%Y-%m') AS month, category_group, count(*) AS rows,
       CAST(sum(signed_amount) AS DECIMAL(28,4)) AS total_amount
FROM ledger WHERE posted_date IS NOT NULL GROUP BY 1, 2, 3
