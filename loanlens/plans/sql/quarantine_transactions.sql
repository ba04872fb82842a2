-- Surviving transactions that fail a rule, with the rules they fail.
SELECT t.* EXCLUDE (copies), concat_ws(';',
    CASE WHEN f.facility_id IS NULL THEN 'invalid_facility' END,
    CASE WHEN t.period_end_date IS NULL THEN 'missing_date' END,
    CASE WHEN t.outstanding_exposure IS NULL OR t.outstanding_exposure < 0 THEN 'bad_exposure' END,
    CASE WHEN t.days_past_due IS NULL THEN 'missing_dpd' END
) AS reasons
FROM dedup_natural_key t
LEFT JOIN valid_facilities f ON t.facility_id = f.facility_id
WHERE reasons <> ''
