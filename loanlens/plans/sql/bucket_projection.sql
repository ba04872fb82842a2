-- Today's facilities per tier and bucket, pushed through the roll rates twelve times.
WITH RECURSIVE buckets AS (
    SELECT unnest(['Current', '1-30', '31-60', '61-90', '90+']) AS bucket
), today AS (
    SELECT risk_tier, bucket, (count(*) FILTER (dpd_bucket = bucket))::DOUBLE AS held
    FROM feature_table, buckets GROUP BY risk_tier, bucket
), rates AS (
    SELECT t.risk_tier, t.bucket AS source, b.bucket AS target,
        CASE WHEN count(roll_rate) = 0 THEN (source = target)::DOUBLE
            ELSE coalesce(sum(roll_rate) FILTER (to_bucket = b.bucket), 0) END AS rate
    FROM today t
    LEFT JOIN roll_rate_matrix r ON t.risk_tier IS NOT DISTINCT FROM r.risk_tier AND t.bucket = from_bucket, buckets b
    GROUP BY t.risk_tier, t.bucket, b.bucket
), steps AS (
    SELECT risk_tier, 0 AS periods_ahead, bucket AS dpd_bucket, held AS expected_facilities FROM today
    UNION ALL
    SELECT s.risk_tier, periods_ahead + 1, target, sum(expected_facilities * rate)
    FROM steps s JOIN rates r ON s.risk_tier IS NOT DISTINCT FROM r.risk_tier AND dpd_bucket = source
    WHERE periods_ahead < 12
    GROUP BY s.risk_tier, periods_ahead, target
)
SELECT * FROM steps
