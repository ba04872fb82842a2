-- Exposure per facility type and quarter of maturity, with its running share.
SELECT *,
    sum(total_exposure) OVER (PARTITION BY facility_type ORDER BY maturity_quarter NULLS LAST)
        / nullif(sum(total_exposure) OVER (PARTITION BY facility_type), 0) AS cumulative_share
FROM (
    SELECT facility_type, date_trunc('quarter', maturity_date)::DATE AS maturity_quarter, count(*) AS facility_count,
        sum(outstanding_exposure) AS total_exposure
    FROM enriched_snapshot GROUP BY ALL
)
