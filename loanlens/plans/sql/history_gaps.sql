-- Consecutive valid periods more than 31 days apart, with the dates that were sent in between.
SELECT facility_id, gap_start, gap_end, (gap_end - gap_start)::INTEGER AS gap_days,
    (
        SELECT count(DISTINCT t.period_end_date) FROM loan_transactions t
        WHERE t.facility_id = pairs.facility_id AND t.period_end_date > gap_start AND t.period_end_date < gap_end
    ) AS quarantined_periods
FROM (
    SELECT facility_id, period_end_date AS gap_start,
        lead(period_end_date) OVER (PARTITION BY facility_id ORDER BY period_end_date) AS gap_end
    FROM valid_transactions
) pairs
WHERE gap_end - gap_start > 31
