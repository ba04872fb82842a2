-- Each facility's steps so far, folded one by one with a floor at zero.
SELECT facility_id, period_end_date, missed,
    list_reduce(list_prepend(0, steps), lambda days, step: greatest(days + step, 0))::INTEGER AS derived_dpd,
    days_past_due, days_past_due::BIGINT - derived_dpd AS dpd_difference
FROM (
    SELECT *, coalesce(scheduled_payment > 0 AND (actual_payment IS NULL OR actual_payment = 0), false) AS missed,
        list(CASE WHEN missed THEN 30 ELSE -30 END) OVER (PARTITION BY facility_id ORDER BY period_end_date) AS steps
    FROM valid_transactions
)
