-- over: ledger
-- Count and spend per category within each group, plus a subtotal row per group.
SELECT category_group, category, count(*) AS count, CAST(sum(signed_amount) AS DECIMAL(28,4)) AS total_amount
FROM ledger GROUP BY category_group, category
UNION ALL
SELECT category_group, '__GROUP_SUBTOTAL__', count(*), CAST(sum(signed_amount) AS DECIMAL(28,4))
FROM ledger GROUP BY category_group
