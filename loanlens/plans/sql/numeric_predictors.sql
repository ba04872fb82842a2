-- One row per facility and numeric predictor, with the predictor's position.
SELECT facility_id, split, label, place, predictor, number
FROM (
    SELECT facility_id, split, label, unnest(range(10)) AS place, unnest([
        years_in_business, annual_revenue, credit_limit, interest_rate, collateral_value,
        outstanding_exposure, vintage_months, utilization_ratio, payment_ratio_trailing3_avg, dpd_max_trailing6
    ]) AS number
    FROM labelled_features
)
JOIN predictor_names USING (place)
