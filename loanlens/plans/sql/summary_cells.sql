-- The scored book by tier and bucket.
SELECT risk_tier, dpd_bucket, count(*) AS facility_count, avg(risk_score) AS avg_risk_score,
    avg(utilization_ratio) AS avg_utilization
FROM scored_book GROUP BY ALL
