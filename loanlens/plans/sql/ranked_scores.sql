-- Every scored facility, once within the book and once within its tier, with the class counts at and above its score.
SELECT *,
    count(*) FILTER (label = 1) OVER peers AS bad,
    count(*) FILTER (label = 0) OVER peers AS good,
    count(*) FILTER (label = 1) OVER (peers ORDER BY risk_score DESC) AS bad_at_least,
    count(*) FILTER (label = 0) OVER (peers ORDER BY risk_score DESC) AS good_at_least,
    count(*) FILTER (label = 0) OVER (PARTITION BY scope, risk_tier, risk_score) AS good_tied
FROM (
    SELECT 'tier' AS scope, risk_tier, risk_score, label FROM scored_book
    UNION ALL SELECT 'all', NULL, risk_score, label FROM scored_book
    UNION ALL SELECT 'all', NULL, NULL, NULL
)
WINDOW peers AS (PARTITION BY scope, risk_tier)
