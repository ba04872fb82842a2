-- Raw rows per table.
SELECT 'borrowers' AS table_name, count(*) AS row_count FROM borrowers
UNION ALL SELECT 'facilities', count(*) FROM facilities
UNION ALL SELECT 'transactions', count(*) FROM loan_transactions
