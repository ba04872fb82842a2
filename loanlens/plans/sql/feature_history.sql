-- The 19 feature columns at every valid period.
SELECT borrower_id, facility_id, period_end_date, risk_tier, industry, years_in_business, annual_revenue, facility_type,
    credit_limit, interest_rate, collateral_value, outstanding_exposure, days_past_due, dpd_bucket, vintage_months,
    utilization_ratio, rolled_worse_3mo, payment_ratio_trailing3_avg, dpd_max_trailing6
FROM enriched_history
