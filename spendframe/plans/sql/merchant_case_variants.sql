-- over: ledger
-- Merchant texts that differ only by letter case.
SELECT upper(description_clean) AS upper_key, count(DISTINCT description_clean) AS variants, count(*) AS rows,
       CAST(sum(signed_amount) AS DECIMAL(28,4)) AS total_amount
FROM ledger GROUP BY 1 HAVING count(DISTINCT description_clean) >= 2
