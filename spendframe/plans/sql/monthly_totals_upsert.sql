-- over: ledger
-- The upserted monthly totals table ends equal to the batch monthly totals.
SELECT strftime(posted_date, '%Y-%m') AS month, category_group, CAST(sum(signed_amount) AS DECIMAL(28,4)) AS total_amount
FROM ledger WHERE posted_date IS NOT NULL GROUP BY 1, 2
