-- Untouched role cells of every distinct line, roles bound per file.
WITH facts AS (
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
)
SELECT DISTINCT l.file_id, l.line_no, l.source_dir, l.source_file,
    CASE f.description_col WHEN 'description' THEN l.description WHEN 'details' THEN l.details
         WHEN 'payee' THEN l.payee WHEN 'memo' THEN l.memo END AS raw_description,
    CASE f.debit_col WHEN 'debit' THEN l.debit WHEN 'withdrawal' THEN l.withdrawal
         WHEN 'outflow' THEN l.outflow END AS raw_debit,
    CASE f.credit_col WHEN 'credit' THEN l.credit WHEN 'deposit' THEN l.deposit
         WHEN 'inflow' THEN l.inflow END AS raw_credit,
    CASE f.amount_col WHEN 'amount' THEN l.amount WHEN 'amt' THEN l.amt WHEN 'value' THEN l.value END AS raw_amount,
    l.posted_date AS raw_posted_date,
    coalesce(l.category, l.cat, l.type) AS raw_existing_category
FROM staged_rows l JOIN facts f USING (file_id)
