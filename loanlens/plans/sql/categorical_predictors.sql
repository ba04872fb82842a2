-- One row per facility and categorical predictor, with the predictor's position.
SELECT facility_id, split, unnest([0, 1, 2]) AS block, unnest(['risk_tier', 'industry', 'facility_type']) AS column_name,
    unnest([risk_tier, industry, facility_type]) AS category
FROM labelled_features
