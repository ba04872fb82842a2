-- AUC and KS of each numeric predictor, from the rows of each class below and at every value.
WITH observed AS (
    SELECT predictor, label,
        CASE WHEN isnan(number) THEN NULL WHEN predictor = 'payment_ratio_trailing3_avg' THEN round(number, 9)
            ELSE number END AS score
    FROM numeric_predictors
), ranked AS (
    SELECT *,
        count(score) FILTER (label = 1) OVER (PARTITION BY predictor) AS bad,
        count(score) FILTER (label = 0) OVER (PARTITION BY predictor) AS good,
        count(score) FILTER (label = 1) OVER (PARTITION BY predictor ORDER BY score) AS bad_up_to,
        count(score) FILTER (label = 0) OVER (PARTITION BY predictor ORDER BY score) AS good_up_to,
        count(score) FILTER (label = 0) OVER (PARTITION BY predictor, score) AS good_tied
    FROM observed
)
SELECT predictor, count(score) AS used_rows, count(label) - count(score) AS missing_rows,
    avg((good_up_to - good_tied / 2) / nullif(good, 0)) FILTER (label = 1 AND score IS NOT NULL) AS auc,
    max(abs(bad_up_to / nullif(bad, 0) - good_up_to / nullif(good, 0))) AS ks
FROM predictor_names LEFT JOIN ranked USING (predictor) GROUP BY predictor
