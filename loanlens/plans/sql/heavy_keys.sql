-- Parent ids with at least 0.15% of a table's raw rows.
SELECT source_column, key_value, count(*) AS approx_rows,
    (sum(count(*)) OVER (PARTITION BY source_column))::BIGINT AS table_rows
FROM (
    SELECT 'facilities.borrower_id' AS source_column, borrower_id AS key_value FROM facilities
    UNION ALL SELECT 'loan_transactions.facility_id', facility_id FROM loan_transactions
    UNION ALL SELECT 'transaction_feed.facility_id', facility_id FROM transaction_feed
)
GROUP BY source_column, key_value
QUALIFY key_value IS NOT NULL AND approx_rows >= 0.0015 * table_rows
