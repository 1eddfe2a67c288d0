-- over: ledger
-- Monthly group totals at the end of the following month and now, where lines landed after that.
WITH landed AS (SELECT DISTINCT file_id, line_no, landed_at FROM staged_rows),
dated AS (
    SELECT date_trunc('month', posted_date) AS month, category_group, file_id, signed_amount,
           landed_at >= date_trunc('month', posted_date) + INTERVAL 2 MONTH AS late
    FROM ledger JOIN landed USING (file_id, line_no) WHERE posted_date IS NOT NULL
)
SELECT strftime(month, '%Y-%m') AS month, category_group,
       CAST(coalesce(sum(signed_amount) FILTER (NOT late), 0) AS DECIMAL(28,4)) AS first_total,
       count(*) FILTER (late) AS late_rows, count(DISTINCT file_id) FILTER (late) AS late_files,
       CAST(sum(signed_amount) AS DECIMAL(28,4)) AS final_total
FROM dated GROUP BY 1, 2 HAVING count(*) FILTER (late) > 0
