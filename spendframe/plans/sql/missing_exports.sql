-- over: dates
-- Months without any line of an account, between two months that have some.
WITH accounts AS (SELECT DISTINCT file_id, line_no, owner_id, source_dir FROM staged_rows),
covered AS (
    SELECT DISTINCT owner_id, source_dir, date_trunc('month', coalesce(posted_date, transaction_date, date)) AS month
    FROM dates JOIN accounts USING (file_id, line_no) WHERE coalesce(posted_date, transaction_date, date) IS NOT NULL
),
pairs AS (SELECT *, lead(month) OVER (PARTITION BY owner_id, source_dir ORDER BY month) AS following FROM covered)
SELECT owner_id, source_dir, strftime(month + INTERVAL 1 MONTH, '%Y-%m') AS first_month,
       strftime(following - INTERVAL 1 MONTH, '%Y-%m') AS last_month, datediff('month', month, following) - 1 AS months
FROM pairs WHERE datediff('month', month, following) > 1
