-- The highest bureau score between 0 and 1 per facility and date.
SELECT facility_id, score_date, max(bureau_score) AS risk_score
FROM bureau_scores
WHERE facility_id IS NOT NULL AND score_date IS NOT NULL AND bureau_score >= 0 AND bureau_score <= 1
GROUP BY ALL
