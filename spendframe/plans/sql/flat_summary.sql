-- over: enriched
-- Spend by fine label and merchant for files with no group column, plus a total row.
WITH files AS (
    SELECT source_file FROM enriched GROUP BY source_file HAVING count(category_group) = 0
),
rows AS (SELECT e.* FROM enriched e JOIN files USING (source_file))
SELECT category, description_clean AS description, count(*) AS count,
       CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(28,4)) AS total_amount
FROM rows GROUP BY category, description_clean
UNION ALL
SELECT '__ALL__', '__TOTAL__', count(*), CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(28,4)) FROM rows
