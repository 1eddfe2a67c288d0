-- over: ledger
-- Calendar month of every dated expense row.
SELECT file_id, line_no, strftime(posted_date, '%Y-%m') AS month FROM ledger WHERE posted_date IS NOT NULL
