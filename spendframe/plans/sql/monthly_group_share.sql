-- over: ledger
-- Each group's share of its month's spend.
WITH m AS (
    SELECT strftime(posted_date, '%Y-%m') AS month, category_group, CAST(sum(signed_amount) AS DECIMAL(28,4)) AS total_amount
    FROM ledger WHERE posted_date IS NOT NULL GROUP BY 1, 2
)
SELECT month, category_group, total_amount,
       CASE WHEN sum(total_amount) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE CAST(total_amount AS DOUBLE) / CAST(sum(total_amount) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM m
