-- What each facility paid after its first period of 90 or more days past due, summed per tier and year.
WITH first_defaults AS (
    SELECT facility_id, risk_tier, period_end_date AS default_date, outstanding_exposure AS owed
    FROM enriched_history WHERE days_past_due >= 90
    QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY period_end_date) = 1
), workouts AS (
    SELECT risk_tier, default_date, owed, count(*) FILTER (days_past_due <= 0) > 0 AS has_cured,
        least(greatest(coalesce(sum(actual_payment) FILTER (isfinite(actual_payment)), 0), 0), owed) AS paid
    FROM first_defaults d
    LEFT JOIN valid_transactions t ON d.facility_id = t.facility_id AND period_end_date > default_date
    GROUP BY d.facility_id, risk_tier, default_date, owed
)
SELECT risk_tier, year(default_date)::INTEGER AS default_year, count(*) AS defaults,
    count(*) FILTER (has_cured) AS cured, sum(owed) AS exposure_at_default, sum(paid) AS recovered,
    recovered / nullif(exposure_at_default, 0) AS recovery_rate
FROM workouts
GROUP BY risk_tier, default_year
