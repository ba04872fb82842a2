-- The mean share of negatives that a positive outscores, a tie counting one half.
SELECT scope, risk_tier, bad AS positives, good AS negatives,
    avg((good - good_at_least + good_tied / 2) / nullif(good, 0)) FILTER (label = 1) AS auc
FROM ranked_scores GROUP BY scope, risk_tier, bad, good
