-- What became of every facility id in the raw tables.
SELECT facility_id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM facilities f WHERE f.facility_id = ids.facility_id) THEN 'unknown_facility'
        WHEN facility_id NOT IN (SELECT facility_id FROM valid_facilities) THEN 'quarantined'
        WHEN sent.n IS NULL THEN 'no_history'
        WHEN kept.n IS NULL THEN 'no_valid_history'
        ELSE 'featured' END AS outcome,
    coalesce(sent.n, 0) AS raw_rows,
    coalesce(kept.n, 0) AS valid_rows
FROM (SELECT facility_id FROM facilities UNION SELECT facility_id FROM loan_transactions) ids
LEFT JOIN (SELECT facility_id, count(*) AS n FROM loan_transactions GROUP BY ALL) sent USING (facility_id)
LEFT JOIN (SELECT facility_id, count(*) AS n FROM valid_transactions GROUP BY ALL) kept USING (facility_id)
WHERE facility_id IS NOT NULL
