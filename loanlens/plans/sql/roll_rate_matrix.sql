-- Moves between the buckets of consecutive periods.
SELECT risk_tier, from_bucket, to_bucket, count(*) AS moves, sum(outstanding_exposure) AS moved_exposure,
    count(*) / sum(count(*)) OVER (PARTITION BY risk_tier, from_bucket) AS roll_rate
FROM (
    SELECT risk_tier, outstanding_exposure, dpd_bucket AS from_bucket,
        lead(dpd_bucket) OVER (PARTITION BY facility_id ORDER BY period_end_date) AS to_bucket
    FROM feature_history
)
WHERE to_bucket IS NOT NULL
GROUP BY risk_tier, from_bucket, to_bucket
