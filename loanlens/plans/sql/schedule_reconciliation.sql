-- The schedule matched against the reported periods.
WITH periods AS (
    SELECT coalesce(s.facility_id, t.facility_id) AS facility_id, due_date, period_end_date, instalment,
        coalesce(actual_payment, 0) AS paid
    FROM payment_schedule s
    FULL JOIN (SELECT * FROM valid_transactions WHERE period_end_date <= DATE '2024-12-31') t
        ON s.facility_id = t.facility_id AND due_date = period_end_date
)
SELECT facility_id, count(due_date) AS scheduled_periods, count(*) FILTER (due_date = period_end_date) AS matched_periods,
    count(due_date) FILTER (period_end_date IS NULL) AS missing_periods,
    count(period_end_date) FILTER (due_date IS NULL) AS unscheduled_periods,
    count(period_end_date) FILTER (
        isfinite(paid) AND greatest(least(paid, 1e15), -1e15)::VARCHAR::DECIMAL(24, 2) < instalment
    ) AS underpaid_periods,
    min(due_date) FILTER (period_end_date IS NULL) AS first_missing_date
FROM valid_facilities LEFT JOIN periods USING (facility_id)
GROUP BY facility_id
