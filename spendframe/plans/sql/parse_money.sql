-- Debit, credit and amount role cells of every distinct line parsed into exact decimals.
WITH ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
        || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
        || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
        || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
facts AS (
    SELECT file_id,
        CASE WHEN count(debit) > 0 THEN 'debit' WHEN count(withdrawal) > 0 THEN 'withdrawal'
             WHEN count(outflow) > 0 THEN 'outflow' END AS debit_col,
        CASE WHEN count(credit) > 0 THEN 'credit' WHEN count(deposit) > 0 THEN 'deposit'
             WHEN count(inflow) > 0 THEN 'inflow' END AS credit_col,
        CASE WHEN count(amount) > 0 THEN 'amount' WHEN count(amt) > 0 THEN 'amt'
             WHEN count(value) > 0 THEN 'value' END AS amount_col
    FROM staged_rows GROUP BY file_id
),
cells AS (
    SELECT DISTINCT l.file_id, l.line_no,
        CASE f.debit_col WHEN 'debit' THEN l.debit WHEN 'withdrawal' THEN l.withdrawal
             WHEN 'outflow' THEN l.outflow END AS d,
        CASE f.credit_col WHEN 'credit' THEN l.credit WHEN 'deposit' THEN l.deposit
             WHEN 'inflow' THEN l.inflow END AS c,
        CASE f.amount_col WHEN 'amount' THEN l.amount WHEN 'amt' THEN l.amt WHEN 'value' THEN l.value END AS a
    FROM staged_rows l JOIN facts f USING (file_id)
),
stripped AS (
    SELECT file_id, line_no,
        replace(replace(trim(d, ws.chars), '$', ''), ',', '') AS d0,
        replace(replace(trim(c, ws.chars), '$', ''), ',', '') AS c0,
        replace(replace(trim(a, ws.chars), '$', ''), ',', '') AS a0
    FROM cells CROSS JOIN ws
),
signed AS (
    SELECT file_id, line_no,
        CASE WHEN regexp_full_match(d0, '(?s)[(].*[)]') THEN '-' || substr(d0, 2, length(d0) - 2) ELSE d0 END AS d1,
        CASE WHEN regexp_full_match(c0, '(?s)[(].*[)]') THEN '-' || substr(c0, 2, length(c0) - 2) ELSE c0 END AS c1,
        CASE WHEN regexp_full_match(a0, '(?s)[(].*[)]') THEN '-' || substr(a0, 2, length(a0) - 2) ELSE a0 END AS a1
    FROM stripped
)
SELECT file_id, line_no,
    CASE WHEN regexp_full_match(d1, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(d1 AS DECIMAL(18,4)) END AS debit,
    CASE WHEN regexp_full_match(c1, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(c1 AS DECIMAL(18,4)) END AS credit,
    CASE WHEN regexp_full_match(a1, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(a1 AS DECIMAL(18,4)) END AS amount
FROM signed
