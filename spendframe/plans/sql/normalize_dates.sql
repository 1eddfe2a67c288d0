-- The three date cells of every distinct line, parsed value by value: the first
-- form a trimmed value fully matches as a real calendar date wins.
WITH ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
        || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
        || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
        || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
t AS (
    SELECT DISTINCT file_id, line_no, trim(transaction_date, ws.chars) AS d_transaction_date,
           trim(posted_date, ws.chars) AS d_posted_date, trim(date, ws.chars) AS d_date
    FROM staged_rows CROSS JOIN ws
)
SELECT file_id, line_no,
    coalesce(
        CASE WHEN regexp_full_match(d_transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?')
             THEN try_cast(substr(d_transaction_date, 1, 10) AS DATE) END,
        CASE WHEN regexp_full_match(d_transaction_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
             THEN try_cast(split_part(d_transaction_date, '/', 1) || '-' || lpad(split_part(d_transaction_date, '/', 2), 2, '0') || '-'
                           || lpad(split_part(d_transaction_date, '/', 3), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_transaction_date, '[0-9]{8}')
             THEN try_cast(substr(d_transaction_date, 1, 4) || '-' || substr(d_transaction_date, 5, 2) || '-' || substr(d_transaction_date, 7, 2) AS DATE) END,
        CASE WHEN regexp_full_match(d_transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_cast(split_part(d_transaction_date, '/', 3) || '-' || lpad(split_part(d_transaction_date, '/', 1), 2, '0') || '-'
                           || lpad(split_part(d_transaction_date, '/', 2), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
             THEN try_cast('20' || split_part(d_transaction_date, '/', 3) || '-' || lpad(split_part(d_transaction_date, '/', 1), 2, '0') || '-'
                           || lpad(split_part(d_transaction_date, '/', 2), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_transaction_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN try_cast(split_part(d_transaction_date, '-', 3) || '-' || lpad(split_part(d_transaction_date, '-', 1), 2, '0') || '-'
                           || lpad(split_part(d_transaction_date, '-', 2), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_transaction_date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
             THEN try_cast(regexp_extract(d_transaction_date, '([0-9]{4})$', 1) || '-'
                           || lpad(CAST(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                                                      upper(substr(d_transaction_date, 1, 3))) AS VARCHAR), 2, '0') || '-'
                           || lpad(regexp_extract(d_transaction_date, ' ([0-9]{1,2}),', 1), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_transaction_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
             THEN try_cast(split_part(d_transaction_date, '-', 3) || '-'
                           || lpad(CAST(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                                                      upper(split_part(d_transaction_date, '-', 2))) AS VARCHAR), 2, '0') || '-'
                           || lpad(split_part(d_transaction_date, '-', 1), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_transaction_date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
             THEN try_cast(split_part(d_transaction_date, '.', 3) || '-' || lpad(split_part(d_transaction_date, '.', 2), 2, '0') || '-'
                           || lpad(split_part(d_transaction_date, '.', 1), 2, '0') AS DATE) END
    ) AS transaction_date,
    coalesce(
        CASE WHEN regexp_full_match(d_posted_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?')
             THEN try_cast(substr(d_posted_date, 1, 10) AS DATE) END,
        CASE WHEN regexp_full_match(d_posted_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
             THEN try_cast(split_part(d_posted_date, '/', 1) || '-' || lpad(split_part(d_posted_date, '/', 2), 2, '0') || '-'
                           || lpad(split_part(d_posted_date, '/', 3), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_posted_date, '[0-9]{8}')
             THEN try_cast(substr(d_posted_date, 1, 4) || '-' || substr(d_posted_date, 5, 2) || '-' || substr(d_posted_date, 7, 2) AS DATE) END,
        CASE WHEN regexp_full_match(d_posted_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_cast(split_part(d_posted_date, '/', 3) || '-' || lpad(split_part(d_posted_date, '/', 1), 2, '0') || '-'
                           || lpad(split_part(d_posted_date, '/', 2), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_posted_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
             THEN try_cast('20' || split_part(d_posted_date, '/', 3) || '-' || lpad(split_part(d_posted_date, '/', 1), 2, '0') || '-'
                           || lpad(split_part(d_posted_date, '/', 2), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_posted_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN try_cast(split_part(d_posted_date, '-', 3) || '-' || lpad(split_part(d_posted_date, '-', 1), 2, '0') || '-'
                           || lpad(split_part(d_posted_date, '-', 2), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_posted_date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
             THEN try_cast(regexp_extract(d_posted_date, '([0-9]{4})$', 1) || '-'
                           || lpad(CAST(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                                                      upper(substr(d_posted_date, 1, 3))) AS VARCHAR), 2, '0') || '-'
                           || lpad(regexp_extract(d_posted_date, ' ([0-9]{1,2}),', 1), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_posted_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
             THEN try_cast(split_part(d_posted_date, '-', 3) || '-'
                           || lpad(CAST(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                                                      upper(split_part(d_posted_date, '-', 2))) AS VARCHAR), 2, '0') || '-'
                           || lpad(split_part(d_posted_date, '-', 1), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_posted_date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
             THEN try_cast(split_part(d_posted_date, '.', 3) || '-' || lpad(split_part(d_posted_date, '.', 2), 2, '0') || '-'
                           || lpad(split_part(d_posted_date, '.', 1), 2, '0') AS DATE) END
    ) AS posted_date,
    coalesce(
        CASE WHEN regexp_full_match(d_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?')
             THEN try_cast(substr(d_date, 1, 10) AS DATE) END,
        CASE WHEN regexp_full_match(d_date, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
             THEN try_cast(split_part(d_date, '/', 1) || '-' || lpad(split_part(d_date, '/', 2), 2, '0') || '-'
                           || lpad(split_part(d_date, '/', 3), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_date, '[0-9]{8}')
             THEN try_cast(substr(d_date, 1, 4) || '-' || substr(d_date, 5, 2) || '-' || substr(d_date, 7, 2) AS DATE) END,
        CASE WHEN regexp_full_match(d_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_cast(split_part(d_date, '/', 3) || '-' || lpad(split_part(d_date, '/', 1), 2, '0') || '-'
                           || lpad(split_part(d_date, '/', 2), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
             THEN try_cast('20' || split_part(d_date, '/', 3) || '-' || lpad(split_part(d_date, '/', 1), 2, '0') || '-'
                           || lpad(split_part(d_date, '/', 2), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN try_cast(split_part(d_date, '-', 3) || '-' || lpad(split_part(d_date, '-', 1), 2, '0') || '-'
                           || lpad(split_part(d_date, '-', 2), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_date, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
             THEN try_cast(regexp_extract(d_date, '([0-9]{4})$', 1) || '-'
                           || lpad(CAST(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                                                      upper(substr(d_date, 1, 3))) AS VARCHAR), 2, '0') || '-'
                           || lpad(regexp_extract(d_date, ' ([0-9]{1,2}),', 1), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
             THEN try_cast(split_part(d_date, '-', 3) || '-'
                           || lpad(CAST(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                                                      upper(split_part(d_date, '-', 2))) AS VARCHAR), 2, '0') || '-'
                           || lpad(split_part(d_date, '-', 1), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(d_date, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
             THEN try_cast(split_part(d_date, '.', 3) || '-' || lpad(split_part(d_date, '.', 2), 2, '0') || '-'
                           || lpad(split_part(d_date, '.', 1), 2, '0') AS DATE) END
    ) AS date
FROM t
