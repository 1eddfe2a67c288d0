-- over: ledger
-- Every (month, group) pair of the monthly totals with its absolute spend, 0 when absent.
WITH m AS (
    SELECT strftime(posted_date, '%Y-%m') AS month, category_group, sum(signed_amount) AS total
    FROM ledger WHERE posted_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.month, b.category_group, CAST(coalesce(abs(m.total), 0) AS DECIMAL(28,4)) AS abs_total
FROM (SELECT DISTINCT month FROM m) a CROSS JOIN (SELECT DISTINCT category_group FROM m) b
LEFT JOIN m ON m.month = a.month AND m.category_group = b.category_group
