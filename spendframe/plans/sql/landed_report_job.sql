-- over: ledger
-- The whole landed job returns its spend summary: by group, category and merchant, plus the total row.
SELECT category_group, category, description_clean AS description, count(*) AS count,
       CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(28,4)) AS total_amount
FROM ledger GROUP BY category_group, category, description_clean
UNION ALL
SELECT '__ALL__', '__ALL__', '__TOTAL__', count(*), CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(28,4))
FROM ledger
