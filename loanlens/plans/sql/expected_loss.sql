-- Probability of default times loss given default, with collateral at 60% of its value and a loss of 10% at least.
WITH priced AS (
    SELECT risk_tier, outstanding_exposure AS exposure, if(days_past_due >= 90, 1, risk_score) AS probability,
        CASE WHEN days_past_due >= 90 THEN 'defaulted' WHEN label = 1 THEN 'watch' ELSE 'performing' END AS stage,
        if(isfinite(collateral_value) AND collateral_value > 0, 0.6 * collateral_value, 0) AS cover,
        greatest(exposure - cover, 0.1 * exposure) AS loss
    FROM labelled_features f
    ASOF LEFT JOIN usable_scores s ON f.facility_id = s.facility_id AND period_end_date >= score_date
)
SELECT risk_tier, stage, count(*) AS facility_count, sum(exposure) AS total_exposure,
    coalesce(sum(exposure) FILTER (probability IS NULL), 0) AS unscored_exposure,
    sum(loss) AS loss_given_default, sum(probability * loss) AS expected_loss
FROM priced
GROUP BY ALL
