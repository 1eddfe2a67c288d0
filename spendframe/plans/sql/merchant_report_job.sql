-- over: ledger
-- Each merchant text with the smallest set of two or more words, out of those that texts have, within its own.
WITH texts AS (
    SELECT description_clean, count(*) AS rows, CAST(sum(signed_amount) AS DECIMAL(28,4)) AS total_amount,
           list_sort(list_distinct(regexp_extract_all(upper(replace(description_clean, 'ß', 'ss')), '\p{L}+'))) AS words
    FROM ledger GROUP BY 1
),
sets AS (SELECT words, array_to_string(words, ' ') AS name, sum(rows) AS n FROM texts WHERE len(words) >= 2 GROUP BY ALL),
smallest AS (
    SELECT whole.words, part.name FROM sets whole JOIN sets part ON list_has_all(whole.words, part.words)
    QUALIFY row_number() OVER (PARTITION BY whole.words ORDER BY len(part.words), part.n DESC, part.name) = 1
)
SELECT description_clean,
       CASE WHEN len(words) = 0 THEN description_clean WHEN len(words) = 1 THEN words[1] ELSE name END AS merchant,
       rows, total_amount
FROM texts LEFT JOIN smallest USING (words)
