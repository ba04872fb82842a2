-- Every feed record once, accepted or quarantined.
SELECT * EXCLUDE (failed), CASE WHEN failed = '' THEN 'accepted' ELSE 'quarantined' END AS status,
    nullif(failed, '') AS reasons
FROM (
    SELECT DISTINCT r.*, concat_ws(';',
        CASE WHEN f.facility_id IS NULL THEN 'invalid_facility' END,
        CASE WHEN period_end_date IS NULL THEN 'missing_date' END,
        CASE WHEN outstanding_exposure IS NULL OR outstanding_exposure < 0 THEN 'bad_exposure' END,
        CASE WHEN days_past_due IS NULL THEN 'missing_dpd' END
    ) AS failed
    FROM transaction_feed r LEFT JOIN valid_facilities f ON r.facility_id = f.facility_id
)
