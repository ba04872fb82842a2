-- Quarantined transactions whose facility and period came again in an accepted feed record.
WITH followed AS (
    SELECT q.reasons, (
        SELECT max(received_at) FROM routed_records r
        WHERE status = 'accepted' AND r.facility_id = q.facility_id AND r.period_end_date = q.period_end_date
    ) AS repaired_at
    FROM quarantine_transactions q
)
SELECT reasons, count(*) AS quarantined_rows, count(repaired_at) AS repaired_rows,
    count(*) FILTER (repaired_at IS NULL) AS open_rows, max(repaired_at) AS last_repaired_at
FROM followed
GROUP BY reasons
