-- Column bound to each role per file: the first alias with a non-null cell.
SELECT file_id,
    CASE WHEN count(description) > 0 THEN 'description' WHEN count(details) > 0 THEN 'details'
         WHEN count(payee) > 0 THEN 'payee' WHEN count(memo) > 0 THEN 'memo' END AS description_col,
    CASE WHEN count(debit) > 0 THEN 'debit' WHEN count(withdrawal) > 0 THEN 'withdrawal'
         WHEN count(outflow) > 0 THEN 'outflow' END AS debit_col,
    CASE WHEN count(credit) > 0 THEN 'credit' WHEN count(deposit) > 0 THEN 'deposit'
         WHEN count(inflow) > 0 THEN 'inflow' END AS credit_col,
    CASE WHEN count(amount) > 0 THEN 'amount' WHEN count(amt) > 0 THEN 'amt'
         WHEN count(value) > 0 THEN 'value' END AS amount_col
FROM staged_rows GROUP BY file_id
