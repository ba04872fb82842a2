-- Null and repeated keys in the delivered files.
SELECT table_name, key_column, row_count, row_count - filled AS null_count, null_count / nullif(row_count, 0) AS null_rate,
    row_count - distinct_keys AS duplicate_rows
FROM (
    SELECT 'borrowers' AS table_name, 'borrower_id' AS key_column, count(*) AS row_count, count(borrower_id) AS filled,
        count(DISTINCT [borrower_id]) AS distinct_keys
    FROM delivered_borrowers
    UNION ALL
    SELECT 'facilities', 'facility_id', count(*), count(facility_id), count(DISTINCT [facility_id])
    FROM delivered_facilities
    UNION ALL
    SELECT 'transactions', unnest(['facility_id', 'period_end_date']), count(*),
        unnest([count(facility_id), count(period_end_date)]), count(DISTINCT (facility_id, period_end_date))
    FROM delivered_transactions
)
