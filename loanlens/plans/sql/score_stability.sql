-- Each quarter's population stability index against the deciles of 2023.
WITH baseline AS (
    SELECT risk_score, row_number() OVER (ORDER BY risk_score) AS place, count(*) OVER () AS n
    FROM usable_scores WHERE year(score_date) = 2023
), edges AS (
    SELECT risk_score AS edge FROM baseline, range(1, 10) AS deciles(j) WHERE place = ceil(j * n / 10)
), banded AS (
    SELECT date_trunc('quarter', score_date)::DATE AS quarter_start,
        (SELECT count(*) FROM edges WHERE edge < risk_score) AS band
    FROM usable_scores
), quarter_shares AS (
    SELECT quarter_start, k, count(*) AS score_count, (count(*) FILTER (band = k) + 0.5) / (count(*) + 5) AS q
    FROM banded, range(10) AS bands(k) GROUP BY quarter_start, k
), baseline_shares AS (
    SELECT k, (count(*) FILTER (band = k) + 0.5) / (count(*) + 5) AS b
    FROM banded, range(10) AS bands(k) WHERE year(quarter_start) = 2023 GROUP BY k
)
SELECT quarter_start, score_count, sum((q - b) * ln(q / b)) AS psi
FROM quarter_shares LEFT JOIN baseline_shares USING (k)
GROUP BY ALL
