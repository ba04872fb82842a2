-- Parent ids that surviving children name but that are no valid parent.
SELECT 'facilities' AS child_table, borrower_id AS parent_id,
    CASE WHEN borrower_id IS NULL THEN 'null_id'
        WHEN borrower_id IN (SELECT borrower_id FROM borrowers) THEN 'quarantined' ELSE 'unknown' END AS cause,
    count(*) AS child_rows
FROM surviving_facilities ANTI JOIN valid_borrowers USING (borrower_id)
GROUP BY borrower_id
UNION ALL
SELECT 'transactions', facility_id,
    CASE WHEN facility_id IS NULL THEN 'null_id'
        WHEN facility_id IN (SELECT facility_id FROM facilities) THEN 'quarantined' ELSE 'unknown' END,
    count(*)
FROM dedup_natural_key ANTI JOIN valid_facilities USING (facility_id)
GROUP BY facility_id
