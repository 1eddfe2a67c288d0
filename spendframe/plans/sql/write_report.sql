-- over: ledger
-- The written summary read back as text: money with four decimals.
SELECT category_group, category, description_clean AS description, count(*) AS count,
       CAST(CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(28,4)) AS VARCHAR) AS total_amount
FROM ledger GROUP BY category_group, category, description_clean
UNION ALL
SELECT '__ALL__', '__ALL__', '__TOTAL__', count(*), CAST(CAST(coalesce(sum(signed_amount), 0) AS DECIMAL(28,4)) AS VARCHAR)
FROM ledger
