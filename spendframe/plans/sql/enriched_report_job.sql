-- over: enriched
-- Summary by group, label before grouping and merchant, plus the grand total row.
SELECT category_group, category_original AS category, description_clean AS description, count(*) AS count,
       CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(28,4)) AS total_amount
FROM enriched GROUP BY category_group, category_original, description_clean
UNION ALL
SELECT '__ALL__', '__ALL__', '__TOTAL__', count(*), CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(28,4)) FROM enriched
