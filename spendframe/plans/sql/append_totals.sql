-- over: ledger
-- Every account holder's grand total, 0 and 0 for holders without spending.
SELECT o.owner_id, count(l.owner_id) AS count, CAST(coalesce(sum(l.signed_amount), 0) AS DECIMAL(28,4)) AS total_amount
FROM (SELECT DISTINCT owner_id FROM staged_rows) o LEFT JOIN ledger l ON l.owner_id = o.owner_id
GROUP BY o.owner_id
