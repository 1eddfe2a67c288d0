-- Expense ledger from landed statement rows, written plainly in SQL over the
-- staged_rows table: distinct lines, blank and title lines removed, roles
-- bound per file, sign convention per source, spending kept, default rules.
WITH params AS (
    SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31)
        || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195)
        || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202)
        || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288) AS ws
),
lines AS (
    SELECT DISTINCT * FROM staged_rows
),
facts AS (
    SELECT file_id,
        min(line_no) AS first_line_no,
        CASE WHEN count(description) > 0 THEN 'description' WHEN count(details) > 0 THEN 'details'
             WHEN count(payee) > 0 THEN 'payee' WHEN count(memo) > 0 THEN 'memo' END AS description_col,
        CASE WHEN count(debit) > 0 THEN 'debit' WHEN count(withdrawal) > 0 THEN 'withdrawal'
             WHEN count(outflow) > 0 THEN 'outflow' END AS debit_col,
        CASE WHEN count(credit) > 0 THEN 'credit' WHEN count(deposit) > 0 THEN 'deposit'
             WHEN count(inflow) > 0 THEN 'inflow' END AS credit_col,
        CASE WHEN count(amount) > 0 THEN 'amount' WHEN count(amt) > 0 THEN 'amt'
             WHEN count(value) > 0 THEN 'value' END AS amount_col
    FROM staged_rows GROUP BY file_id
),
trimmed AS (
    SELECT l.file_id, l.line_no, l.owner_id, l.source_dir, l.source_file, f.first_line_no, f.description_col,
        l.category AS raw_category, l.cat AS raw_cat, l.type AS raw_type, l.posted_date AS raw_posted_date,
        CASE f.description_col WHEN 'description' THEN l.description WHEN 'details' THEN l.details
             WHEN 'payee' THEN l.payee WHEN 'memo' THEN l.memo END AS raw_description,
        CASE f.debit_col WHEN 'debit' THEN l.debit WHEN 'withdrawal' THEN l.withdrawal
             WHEN 'outflow' THEN l.outflow END AS raw_debit,
        CASE f.credit_col WHEN 'credit' THEN l.credit WHEN 'deposit' THEN l.deposit
             WHEN 'inflow' THEN l.inflow END AS raw_credit,
        CASE f.amount_col WHEN 'amount' THEN l.amount WHEN 'amt' THEN l.amt
             WHEN 'value' THEN l.value END AS raw_amount,
        [trim(l.transaction_date, p.ws), trim(l.posted_date, p.ws), trim(l.date, p.ws),
         trim(l.description, p.ws), trim(l.details, p.ws), trim(l.payee, p.ws), trim(l.memo, p.ws),
         trim(l.category, p.ws), trim(l.cat, p.ws), trim(l.type, p.ws),
         trim(l.debit, p.ws), trim(l.withdrawal, p.ws), trim(l.outflow, p.ws),
         trim(l.credit, p.ws), trim(l.deposit, p.ws), trim(l.inflow, p.ws),
         trim(l.amount, p.ws), trim(l.amt, p.ws), trim(l.value, p.ws),
         trim(l.balance, p.ws), trim(l.check_number, p.ws)] AS cells
    FROM lines l JOIN facts f USING (file_id) CROSS JOIN params p
),
kept AS (
    SELECT * FROM trimmed
    WHERE len(list_filter(cells, lambda x: coalesce(x, '') <> '')) > 0
      AND NOT (line_no = first_line_no
               AND len(list_filter(cells, lambda x: coalesce(x, '') <> '')) = 1
               AND starts_with(lower(list_filter(cells, lambda x: coalesce(x, '') <> '')[1]), 'table '))
      AND description_col IS NOT NULL
),
money AS (
    SELECT k.*,
        trim(k.raw_debit, p.ws) AS debit_text,
        CASE WHEN regexp_full_match(dm.t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(dm.t AS DECIMAL(18,4)) END AS debit_v,
        trim(k.raw_amount, p.ws) AS amount_text,
        CASE WHEN regexp_full_match(am.t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
             THEN try_cast(am.t AS DECIMAL(18,4)) END AS amount_v,
        trim(k.raw_credit, p.ws) AS credit_text
    FROM kept k CROSS JOIN params p
    CROSS JOIN LATERAL (
        SELECT CASE WHEN regexp_full_match(s, '(?s)[(].*[)]') THEN '-' || substr(s, 2, length(s) - 2) ELSE s END AS t
        FROM (SELECT replace(replace(trim(k.raw_debit, p.ws), '$', ''), ',', '') AS s)
    ) dm
    CROSS JOIN LATERAL (
        SELECT CASE WHEN regexp_full_match(s, '(?s)[(].*[)]') THEN '-' || substr(s, 2, length(s) - 2) ELSE s END AS t
        FROM (SELECT replace(replace(trim(k.raw_amount, p.ws), '$', ''), ',', '') AS s)
    ) am
),
conv AS (
    SELECT source_dir, source_file,
        bool_or(coalesce(debit_text, '') <> '') AS has_debit,
        bool_or(coalesce(amount_text, '') <> '') AS has_amount,
        bool_or(coalesce(credit_text, '') <> '') AS has_credit,
        count(*) FILTER (WHERE amount_v < 0) AS neg,
        count(*) FILTER (WHERE amount_v > 0) AS pos
    FROM money GROUP BY source_dir, source_file
),
modes AS (
    SELECT *, CASE WHEN has_debit THEN 'debit'
                   WHEN has_amount AND neg >= greatest(1, floor(pos / 5)) THEN 'amount_negative'
                   WHEN has_amount THEN 'amount_positive'
                   WHEN has_credit THEN 'credit_only'
                   ELSE 'unknown' END AS mode
    FROM conv
),
signed AS (
    SELECT m.*, c.mode,
        CAST(CASE c.mode
            WHEN 'debit' THEN CASE WHEN coalesce(m.debit_text, '') = '' THEN 0 ELSE -m.debit_v END
            WHEN 'amount_negative' THEN CASE WHEN m.amount_v < 0 THEN m.amount_v ELSE 0 END
            WHEN 'amount_positive' THEN CASE WHEN m.amount_v > 0 THEN -m.amount_v ELSE 0 END
            WHEN 'credit_only' THEN 0
        END AS DECIMAL(18,4)) AS signed_amount
    FROM money m JOIN modes c USING (source_dir, source_file)
),
labelled AS (
    SELECT s.*,
        coalesce(trim(s.raw_description, p.ws), '') AS description,
        regexp_replace(coalesce(trim(s.raw_description, p.ws), ''), '[' || p.ws || ']+', ' ', 'g') AS description_clean,
        nullif(trim(coalesce(s.raw_category, s.raw_cat, s.raw_type), p.ws), '') AS existing_category,
        upper(trim(s.raw_description, p.ws)) AS mt,
        trim(s.raw_posted_date, p.ws) AS pd
    FROM signed s CROSS JOIN params p
    WHERE s.signed_amount < 0
),
matched AS (
    SELECT *,
        CASE WHEN mt IS NULL OR mt = '' THEN NULL
            WHEN contains(mt, 'DON MILLER') OR contains(mt, 'MERMAID CAR WASH') OR contains(mt, 'CAR WASH') THEN 'Car Care'
            WHEN contains(mt, 'STARBUCKS') OR contains(mt, 'DUNKIN') OR contains(mt, 'PEETS') OR contains(mt, 'COFFEE')
                 OR contains(mt, 'BARRIQUES') OR contains(mt, 'KAFE') THEN 'Coffee'
            WHEN contains(mt, 'WITHDRAWAL') OR contains(mt, 'ATM') THEN 'Cash & ATM'
            WHEN contains(mt, 'MCDONALD') OR contains(mt, 'CHIPOTLE') OR contains(mt, 'SUBWAY') OR contains(mt, 'GRUBHUB')
                 OR contains(mt, 'UBER EATS') OR contains(mt, 'DOORDASH') OR contains(mt, 'HMONG') OR contains(mt, 'FOODS') THEN 'Dining'
            WHEN contains(mt, 'NETFLIX') OR contains(mt, 'HULU') OR contains(mt, 'SPOTIFY') OR contains(mt, 'DISNEY')
                 OR contains(mt, 'YOUTUBE') OR contains(mt, 'PRIME') THEN 'Entertainment'
            WHEN contains(mt, 'ESSO') OR contains(mt, 'SPEEDWAY') OR contains(mt, 'KWIK') OR contains(mt, 'SHELL')
                 OR contains(mt, 'CHEVRON') OR contains(mt, 'BP') OR contains(mt, 'MOBIL') OR contains(mt, 'TEXACO')
                 OR contains(mt, 'SUNOCO') OR contains(mt, 'CITGO') OR contains(mt, 'OIL CHANGE') OR contains(mt, 'CAR WASH')
                 OR contains(mt, 'REPAIR') OR contains(mt, 'MAINTENANCE') OR contains(mt, 'TIRE') OR contains(mt, 'AUTO PARTS')
                 OR contains(mt, 'JIFFY LUBE') OR contains(mt, 'VALVOLINE') THEN 'Gas/Automotive'
            WHEN contains(mt, 'SAFEWAY') OR contains(mt, 'KROGER') OR contains(mt, 'WHOLE FOODS') OR contains(mt, 'TRADER JOE')
                 OR contains(mt, 'GROCERY') OR contains(mt, 'WOODMAN') OR contains(mt, 'METRO') OR contains(mt, 'SAMSCLUB')
                 OR contains(mt, 'SAMS CLUB') OR contains(mt, 'METCALFE') OR contains(mt, 'ORIENTAL FOOD MARKET')
                 OR contains(mt, 'ASIAN MARKET') OR contains(mt, 'H MART') THEN 'Groceries'
            WHEN contains(mt, 'DENTISTRY') THEN 'Health Care'
            WHEN contains(mt, 'GOFUNDME') OR contains(mt, 'DOCTORS W/O BORDER') OR contains(mt, 'ACLU')
                 OR contains(mt, 'DOCTORSWITHOUTBORDERS') THEN 'Humanitarian'
            WHEN contains(mt, 'LODGING') OR contains(mt, 'HOTEL') OR contains(mt, 'RESORT') THEN 'Lodging'
            WHEN contains(mt, 'VENMO') OR contains(mt, 'PAYPAL') OR contains(mt, 'EBAY') OR contains(mt, 'ZELLE') THEN 'Mobile Pay'
            WHEN contains(mt, 'OTHER TRAVEL') OR contains(mt, 'TRAVEL MISC') THEN 'Other_Travel'
            WHEN contains(mt, 'SMOKE') OR contains(mt, 'MARIJUANA') THEN 'Recreation'
            WHEN contains(mt, 'SHILTS') THEN 'Rent'
            WHEN contains(mt, 'AMAZON') OR contains(mt, 'TARGET') OR contains(mt, 'WALMART') OR contains(mt, 'BEST BUY') THEN 'Merchandise'
            WHEN contains(mt, 'ST. VINCENT DE PAUL') OR contains(mt, 'SVDP') OR contains(mt, 'GOODWILL')
                 OR contains(mt, 'SUPERTHRIFT') THEN 'Thrifting'
            WHEN contains(mt, 'UBER') OR contains(mt, 'LYFT') OR contains(mt, 'METRO') OR contains(mt, 'TRANSIT')
                 OR contains(mt, 'PARKING') OR contains(mt, 'TOLLS') OR contains(mt, 'PRESTO') OR contains(mt, 'TOLLWAY')
                 OR contains(mt, 'PAYGO') OR contains(mt, 'BADGER COACHES') THEN 'Transit'
            WHEN contains(mt, 'AIRLINE') OR contains(mt, 'DELTA') OR contains(mt, 'UNITED') OR contains(mt, 'AA ')
                 OR contains(mt, 'AMERICAN AIRLINES') OR contains(mt, 'SOUTHWEST') OR contains(mt, 'TRAIN')
                 OR contains(mt, 'AMTRAK') OR contains(mt, 'BUS') OR contains(mt, 'AMERICAN AIR') THEN 'Airfare'
        END AS matched_category
    FROM labelled
),
keyworded AS (
    SELECT *,
        CASE matched_category
            WHEN 'Car Care' THEN regexp_extract(mt, 'MERMAID CAR WASH|DON MILLER|CAR WASH', 0)
            WHEN 'Coffee' THEN regexp_extract(mt, 'STARBUCKS|BARRIQUES|DUNKIN|COFFEE|PEETS|KAFE', 0)
            WHEN 'Cash & ATM' THEN regexp_extract(mt, 'WITHDRAWAL|ATM', 0)
            WHEN 'Dining' THEN regexp_extract(mt, 'UBER EATS|MCDONALD|CHIPOTLE|DOORDASH|GRUBHUB|SUBWAY|HMONG|FOODS', 0)
            WHEN 'Entertainment' THEN regexp_extract(mt, 'NETFLIX|SPOTIFY|YOUTUBE|DISNEY|PRIME|HULU', 0)
            WHEN 'Gas/Automotive' THEN regexp_extract(mt, 'MAINTENANCE|OIL CHANGE|AUTO PARTS|JIFFY LUBE|VALVOLINE|SPEEDWAY|CAR WASH|CHEVRON|TEXACO|SUNOCO|REPAIR|SHELL|MOBIL|CITGO|ESSO|KWIK|TIRE|BP', 0)
            WHEN 'Groceries' THEN regexp_extract(mt, 'ORIENTAL FOOD MARKET|ASIAN MARKET|WHOLE FOODS|TRADER JOE|SAMS CLUB|SAMSCLUB|METCALFE|SAFEWAY|GROCERY|WOODMAN|KROGER|H MART|METRO', 0)
            WHEN 'Health Care' THEN regexp_extract(mt, 'DENTISTRY', 0)
            WHEN 'Humanitarian' THEN regexp_extract(mt, 'DOCTORSWITHOUTBORDERS|DOCTORS W/O BORDER|GOFUNDME|ACLU', 0)
            WHEN 'Lodging' THEN regexp_extract(mt, 'LODGING|RESORT|HOTEL', 0)
            WHEN 'Mobile Pay' THEN regexp_extract(mt, 'PAYPAL|VENMO|ZELLE|EBAY', 0)
            WHEN 'Other_Travel' THEN regexp_extract(mt, 'OTHER TRAVEL|TRAVEL MISC', 0)
            WHEN 'Recreation' THEN regexp_extract(mt, 'MARIJUANA|SMOKE', 0)
            WHEN 'Rent' THEN regexp_extract(mt, 'SHILTS', 0)
            WHEN 'Merchandise' THEN regexp_extract(mt, 'BEST BUY|WALMART|AMAZON|TARGET', 0)
            WHEN 'Thrifting' THEN regexp_extract(mt, 'ST[.] VINCENT DE PAUL|SUPERTHRIFT|GOODWILL|SVDP', 0)
            WHEN 'Transit' THEN regexp_extract(mt, 'BADGER COACHES|TRANSIT|PARKING|TOLLWAY|PRESTO|METRO|TOLLS|PAYGO|UBER|LYFT', 0)
            WHEN 'Airfare' THEN regexp_extract(mt, 'AMERICAN AIRLINES|AMERICAN AIR|SOUTHWEST|AIRLINE|UNITED|AMTRAK|DELTA|TRAIN|AA |BUS', 0)
        END AS matched_keyword,
        coalesce(matched_category, existing_category, 'Uncategorized') AS category
    FROM matched
),
grouped AS (
    SELECT k.*,
        CASE
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*AUTO[_' || p.ws || ']*INSURANCE[' || p.ws || ']*') THEN 'Car Care'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*coffee[' || p.ws || ']*') THEN 'Household'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*dining[_' || p.ws || ']*out[' || p.ws || ']*') THEN 'Household'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*dining[' || p.ws || ']*') THEN 'Household'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*grocery[' || p.ws || ']*') THEN 'Household'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*groceries[' || p.ws || ']*') THEN 'Household'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*Food & Dining[' || p.ws || ']*') THEN 'Household'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*shopping[' || p.ws || ']*') THEN 'Other_Services'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*pharmacy[' || p.ws || ']*') THEN 'Other_Services'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*merchandise[' || p.ws || ']*') THEN 'Other_Services'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*other[' || p.ws || ']*') THEN 'Other_Services'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*business[_' || p.ws || ']*services[' || p.ws || ']*') THEN 'Other_Services'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*lodging[' || p.ws || ']*') THEN 'Travel'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*airfare[' || p.ws || ']*') THEN 'Travel'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*other[_' || p.ws || ']*travel[' || p.ws || ']*') THEN 'Travel'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*Gas[_' || p.ws || ']*/[_' || p.ws || ']*Automotive[' || p.ws || ']*') THEN 'Travel'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*Gas[_' || p.ws || ']*/[_' || p.ws || ']*Fuel[' || p.ws || ']*') THEN 'Travel'
            WHEN regexp_full_match(category, '(?i)[' || p.ws || ']*vacation[' || p.ws || ']*') THEN 'Travel'
            ELSE category
        END AS category_group,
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
        ) AS posted_date
    FROM keyworded k CROSS JOIN params p
)
SELECT file_id, line_no, owner_id, source_dir, source_file, posted_date, signed_amount, description,
       description_clean, existing_category, matched_category, matched_keyword, category, category_group
FROM grouped
