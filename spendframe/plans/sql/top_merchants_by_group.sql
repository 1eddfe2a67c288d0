-- over: ledger
-- The ten merchants with the largest spend in each group.
WITH per AS (
    SELECT category_group, description_clean, count(*) AS rows, CAST(sum(signed_amount) AS DECIMAL(28,4)) AS total_amount
    FROM ledger GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY category_group ORDER BY total_amount, rows DESC, description_clean COLLATE "C") AS rank
    FROM per
)
SELECT category_group, CAST(rank AS INTEGER) AS rank, description_clean, rows, total_amount FROM ranked WHERE rank <= 10
