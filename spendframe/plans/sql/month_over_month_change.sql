-- over: ledger
-- Monthly group totals next to the previous calendar month's total.
WITH m AS (
    SELECT strftime(posted_date, '%Y-%m') AS month, category_group, CAST(sum(signed_amount) AS DECIMAL(28,4)) AS total_amount
    FROM ledger WHERE posted_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.month, a.category_group, a.total_amount, b.total_amount AS prev_total, a.total_amount - b.total_amount AS change
FROM m a LEFT JOIN m b
  ON b.category_group = a.category_group
 AND b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
