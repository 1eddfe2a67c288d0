-- Keys of distinct lines minus each file's first line when it is a 'table ...' title.
WITH ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
        || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
        || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
        || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
l AS (
    SELECT DISTINCT s.file_id, s.line_no,
        list_filter([trim(transaction_date, ws.chars), trim(posted_date, ws.chars), trim(date, ws.chars),
                     trim(description, ws.chars), trim(details, ws.chars), trim(payee, ws.chars), trim(memo, ws.chars),
                     trim(category, ws.chars), trim(cat, ws.chars), trim(type, ws.chars), trim(debit, ws.chars),
                     trim(withdrawal, ws.chars), trim(outflow, ws.chars), trim(credit, ws.chars),
                     trim(deposit, ws.chars), trim(inflow, ws.chars), trim(amount, ws.chars), trim(amt, ws.chars),
                     trim(value, ws.chars), trim(balance, ws.chars), trim(check_number, ws.chars)],
                    lambda x: coalesce(x, '') <> '') AS filled,
        min(s.line_no) OVER (PARTITION BY s.file_id) AS first_line
    FROM staged_rows s CROSS JOIN ws
)
SELECT file_id, line_no FROM l
WHERE NOT (line_no = first_line AND len(filled) = 1 AND starts_with(lower(filled[1]), 'table '))
