-- The widest gap between the classes' shares, at the highest score that attains it.
SELECT scope, risk_tier, bad + good AS facility_count,
    abs(bad_at_least * good - good_at_least * bad) / nullif(bad * good, 0) AS ks,
    CASE WHEN bad * good > 0 THEN risk_score END AS cutoff_score
FROM ranked_scores
QUALIFY row_number() OVER (
    PARTITION BY scope, risk_tier ORDER BY abs(bad_at_least * good - good_at_least * bad) DESC, risk_score DESC
) = 1
