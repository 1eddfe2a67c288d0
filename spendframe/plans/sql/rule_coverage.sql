-- over: ledger
-- Hits per default rule category with the overall share of expense rows any rule matched.
WITH rules(priority, category) AS (VALUES
    (1, 'Car Care'), (2, 'Coffee'), (3, 'Cash & ATM'), (4, 'Dining'), (5, 'Entertainment'),
    (6, 'Gas/Automotive'), (7, 'Groceries'), (8, 'Health Care'), (9, 'Humanitarian'), (10, 'Lodging'),
    (11, 'Mobile Pay'), (12, 'Other_Travel'), (13, 'Recreation'), (14, 'Rent'), (15, 'Merchandise'),
    (16, 'Thrifting'), (17, 'Transit'), (18, 'Airfare')),
t AS (SELECT count(*) AS total_rows, count(matched_category) AS matched FROM ledger)
SELECT r.category, count(l.matched_category) AS rule_hits, any_value(t.total_rows) AS total_rows,
       CASE WHEN any_value(t.total_rows) = 0 THEN 0.0
            ELSE round_even(any_value(t.matched) * 100.0 / any_value(t.total_rows), 2) END AS rule_coverage_pct
FROM rules r CROSS JOIN t LEFT JOIN ledger l ON l.matched_category = r.category
GROUP BY r.priority, r.category
