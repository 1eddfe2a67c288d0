-- over: ledger
-- Year-to-date running spend per group.
WITH m AS (
    SELECT strftime(posted_date, '%Y-%m') AS month, category_group, CAST(sum(signed_amount) AS DECIMAL(28,4)) AS total_amount
    FROM ledger WHERE posted_date IS NOT NULL GROUP BY 1, 2
)
SELECT month, category_group, total_amount,
       CAST(sum(total_amount) OVER (PARTITION BY category_group, substr(month, 1, 4) ORDER BY month) AS DECIMAL(38,4)) AS ytd_total
FROM m
