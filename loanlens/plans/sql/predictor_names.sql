-- The numeric predictors, in the order of their slots.
SELECT unnest(range(10)) AS place, unnest([
    'years_in_business', 'annual_revenue', 'credit_limit', 'interest_rate', 'collateral_value',
    'outstanding_exposure', 'vintage_months', 'utilization_ratio', 'payment_ratio_trailing3_avg', 'dpd_max_trailing6'
]) AS predictor
