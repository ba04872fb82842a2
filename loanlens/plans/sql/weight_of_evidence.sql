-- Each numeric predictor in tenths from its highest value down, ties together and missing values in bin 0.
WITH comparable AS (
    SELECT predictor, label,
        if(isnan(number), NULL, if(predictor = 'payment_ratio_trailing3_avg', round(number, 9), number)) AS value
    FROM numeric_predictors
), placed AS (
    SELECT *, rank() OVER (PARTITION BY predictor ORDER BY value DESC NULLS LAST) - 1 AS above,
        count(value) OVER (PARTITION BY predictor) AS known
    FROM comparable
), binned AS (
    SELECT predictor, if(value IS NULL, 0, 10 * above // known + 1)::INTEGER AS bin,
        min(value) AS min_value, max(value) AS max_value,
        count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        (positives + 0.5) / sum(positives + 0.5) OVER (PARTITION BY predictor) AS bad_share,
        (negatives + 0.5) / sum(negatives + 0.5) OVER (PARTITION BY predictor) AS good_share
    FROM placed GROUP BY predictor, bin
)
SELECT * EXCLUDE (bad_share, good_share), ln(good_share / bad_share) AS woe,
    sum((good_share - bad_share) * woe) OVER (PARTITION BY predictor) AS information_value
FROM binned
