-- over: ledger
-- Signed spend per calendar month of the posted date and group.
SELECT strftime(posted_date, '%Y-%m') AS month, category_group, CAST(sum(signed_amount) AS DECIMAL(28,4)) AS total_amount
FROM ledger WHERE posted_date IS NOT NULL GROUP BY 1, 2
