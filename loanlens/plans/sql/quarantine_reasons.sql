-- Quarantined rows per table and failed rule.
SELECT table_name, reason, count(*) AS row_count
FROM (
    SELECT 'borrowers' AS table_name, unnest(string_split(reasons, ';')) AS reason FROM quarantine_borrowers
    UNION ALL SELECT 'facilities', unnest(string_split(reasons, ';')) FROM quarantine_facilities
    UNION ALL SELECT 'transactions', unnest(string_split(reasons, ';')) FROM quarantine_transactions
)
GROUP BY ALL
