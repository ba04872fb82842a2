-- Late periods belong to one spell if the same period ends them.
SELECT facility_id, (row_number() OVER (PARTITION BY facility_id ORDER BY min(period_end_date)))::INTEGER AS spell_no,
    min(period_end_date) AS start_date, max(period_end_date) AS end_date, count(*) AS periods,
    max(days_past_due) AS peak_dpd, cure_date
FROM (
    SELECT *, min(period_end_date) FILTER (days_past_due <= 0) OVER (
        PARTITION BY facility_id ORDER BY period_end_date DESC
    ) AS cure_date
    FROM valid_transactions
)
WHERE days_past_due > 0
GROUP BY facility_id, cure_date
