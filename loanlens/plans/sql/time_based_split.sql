-- The labelled periods before, across and after the cutoff.
SELECT CASE WHEN horizon_end <= DATE '2023-12-31' THEN 'train' WHEN period_end_date > DATE '2023-12-31' THEN 'test'
        ELSE 'gap' END AS split,
    count(*) AS row_count, count(DISTINCT facility_id) AS facility_count, sum(default_next3)::BIGINT AS positives,
    min(period_end_date) AS first_period, max(period_end_date) AS last_period, max(horizon_end) AS last_horizon
FROM forward_default_label
WHERE days_past_due < 90
GROUP BY ALL
