-- The drawn share of the limit at each facility's snapshot.
SELECT facility_id, period_end_date, outstanding_exposure, credit_limit, utilization_ratio FROM enriched_snapshot
