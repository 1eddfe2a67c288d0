-- Labelled rows with posted_date and signed_amount parsed, texts untouched.
WITH ws AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
        || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
        || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
        || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS chars
),
t AS (
    SELECT l.*, trim(l.posted_date, ws.chars) AS pd,
           replace(replace(trim(l.signed_amount, ws.chars), '$', ''), ',', '') AS m0
    FROM labelled_rows l CROSS JOIN ws
),
m AS (
    SELECT *, CASE WHEN regexp_full_match(m0, '(?s)[(].*[)]') THEN '-' || substr(m0, 2, length(m0) - 2) ELSE m0 END AS m1
    FROM t
)
SELECT enriched_file AS source_file,
    coalesce(
        CASE WHEN regexp_full_match(pd, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?)?')
             THEN try_cast(substr(pd, 1, 10) AS DATE) END,
        CASE WHEN regexp_full_match(pd, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}')
             THEN try_cast(split_part(pd, '/', 1) || '-' || lpad(split_part(pd, '/', 2), 2, '0') || '-'
                           || lpad(split_part(pd, '/', 3), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(pd, '[0-9]{8}')
             THEN try_cast(substr(pd, 1, 4) || '-' || substr(pd, 5, 2) || '-' || substr(pd, 7, 2) AS DATE) END,
        CASE WHEN regexp_full_match(pd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_cast(split_part(pd, '/', 3) || '-' || lpad(split_part(pd, '/', 1), 2, '0') || '-'
                           || lpad(split_part(pd, '/', 2), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(pd, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
             THEN try_cast('20' || split_part(pd, '/', 3) || '-' || lpad(split_part(pd, '/', 1), 2, '0') || '-'
                           || lpad(split_part(pd, '/', 2), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(pd, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
             THEN try_cast(split_part(pd, '-', 3) || '-' || lpad(split_part(pd, '-', 1), 2, '0') || '-'
                           || lpad(split_part(pd, '-', 2), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(pd, '[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}')
             THEN try_cast(regexp_extract(pd, '([0-9]{4})$', 1) || '-'
                           || lpad(CAST(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                                                      upper(substr(pd, 1, 3))) AS VARCHAR), 2, '0') || '-'
                           || lpad(regexp_extract(pd, ' ([0-9]{1,2}),', 1), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(pd, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
             THEN try_cast(split_part(pd, '-', 3) || '-'
                           || lpad(CAST(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                                                      upper(split_part(pd, '-', 2))) AS VARCHAR), 2, '0') || '-'
                           || lpad(split_part(pd, '-', 1), 2, '0') AS DATE) END,
        CASE WHEN regexp_full_match(pd, '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
             THEN try_cast(split_part(pd, '.', 3) || '-' || lpad(split_part(pd, '.', 2), 2, '0') || '-'
                           || lpad(split_part(pd, '.', 1), 2, '0') AS DATE) END
    ) AS posted_date,
    description, description_clean,
    CASE WHEN regexp_full_match(m1, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(m1 AS DECIMAL(18,4)) END AS signed_amount,
    category, category_group, category_original
FROM m
