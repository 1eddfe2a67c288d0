-- over: enriched
-- Per group: spend by label before grouping, then a subtotal row.
SELECT category_group, category_original AS category, count(*) AS count,
       CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(28,4)) AS total_amount
FROM enriched WHERE category_group IS NOT NULL GROUP BY category_group, category_original
UNION ALL
SELECT category_group, '__GROUP_SUBTOTAL__', count(*), CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(28,4))
FROM enriched WHERE category_group IS NOT NULL GROUP BY category_group
