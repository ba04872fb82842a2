-- Each tier's delinquent share of exposure per month end, and that of the month before.
WITH months AS (
    SELECT month_end, risk_tier, count(*) AS facility_count, count(*) FILTER (days_past_due > 0) AS delinquent_count,
        sum(outstanding_exposure) AS total_exposure,
        coalesce(sum(outstanding_exposure) FILTER (days_past_due > 0), 0) / nullif(total_exposure, 0) AS delinquent_share
    FROM month_end_positions JOIN valid_facilities USING (facility_id) JOIN valid_borrowers USING (borrower_id)
    GROUP BY month_end, risk_tier
)
SELECT this.*, earlier.delinquent_share AS previous_share
FROM months this
LEFT JOIN months earlier
    ON this.risk_tier IS NOT DISTINCT FROM earlier.risk_tier AND this.month_end = last_day(earlier.month_end + 1)
