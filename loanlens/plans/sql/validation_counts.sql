-- Every raw row is a duplicate, valid or quarantined.
SELECT table_name, raw_rows, raw_rows - survivors AS duplicate_rows, valid_rows, survivors - valid_rows AS quarantined_rows
FROM (
    SELECT 'borrowers' AS table_name, count(*) AS raw_rows,
        (SELECT count(*) FROM surviving_borrowers) AS survivors, (SELECT count(*) FROM valid_borrowers) AS valid_rows
    FROM borrowers
    UNION ALL
    SELECT 'facilities', count(*), (SELECT count(*) FROM surviving_facilities), (SELECT count(*) FROM valid_facilities)
    FROM facilities
    UNION ALL
    SELECT 'transactions', count(*), (SELECT count(*) FROM dedup_natural_key), (SELECT count(*) FROM valid_transactions)
    FROM loan_transactions
)
