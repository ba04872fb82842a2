-- Defaults that followed each period, by band of the score known at the time.
SELECT CASE WHEN risk_score >= 0.5 THEN 6 WHEN risk_score >= 0.2 THEN 5 WHEN risk_score >= 0.1 THEN 4
        WHEN risk_score >= 0.05 THEN 3 WHEN risk_score >= 0.02 THEN 2 WHEN risk_score >= 0.01 THEN 1
        WHEN risk_score >= 0 THEN 0 ELSE -1 END AS score_band,
    count(*) AS row_count, count(*) FILTER (default_next3 = 1) AS defaults, avg(default_next3) AS default_rate,
    avg(risk_score) AS avg_score, avg((risk_score - default_next3) ** 2) AS brier
FROM forward_default_label p
ASOF LEFT JOIN usable_scores s ON p.facility_id = s.facility_id AND period_end_date >= score_date
WHERE days_past_due < 90
GROUP BY ALL
