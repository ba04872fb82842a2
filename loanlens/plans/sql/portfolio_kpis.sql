-- A run's headline figures.
SELECT count(*) AS facility_count, (SELECT sum(quarantined_rows)::BIGINT FROM validation_counts) AS quarantined_rows,
    count(*) FILTER (split = 'test') AS test_rows, avg(label) FILTER (split = 'test') AS test_high_risk_rate,
    avg(utilization_ratio) FILTER (split = 'test') AS test_avg_utilization
FROM labelled_features
