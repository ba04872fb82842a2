-- The non-zero slots of each facility's vector: the one-hot blocks, then the numbers with their gaps filled.
SELECT * FROM one_hot_slots
UNION ALL
SELECT facility_id, (place + (SELECT count(DISTINCT slot) FROM one_hot_slots))::INTEGER, predictor,
    CASE WHEN isfinite(number) THEN number
        ELSE coalesce(avg(number) FILTER (isfinite(number) AND split = 'train') OVER (PARTITION BY predictor), 0)
    END AS filled
FROM numeric_predictors
QUALIFY filled <> 0
