-- The share of each class that scores at least as much as each distinct score.
SELECT *,
    sum(positives) OVER (ORDER BY risk_score DESC) / nullif(sum(positives) OVER (), 0) AS cum_positive_share,
    sum(negatives) OVER (ORDER BY risk_score DESC) / nullif(sum(negatives) OVER (), 0) AS cum_negative_share,
    abs(cum_positive_share - cum_negative_share) AS gap
FROM (
    SELECT risk_score, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives
    FROM scored_book GROUP BY ALL
)
