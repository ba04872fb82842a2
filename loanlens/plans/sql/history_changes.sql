-- The merged history compared with the starting one.
SELECT m.*,
    CASE WHEN v.facility_id IS NULL THEN 'inserted' WHEN m IS DISTINCT FROM v THEN 'updated' ELSE 'unchanged' END
        AS change_type
FROM merged_history m
LEFT JOIN valid_transactions v ON m.facility_id = v.facility_id AND m.period_end_date = v.period_end_date
