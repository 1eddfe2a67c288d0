-- over: ledger
-- Keys and signed amounts of spending lines.
SELECT file_id, line_no, signed_amount FROM ledger
