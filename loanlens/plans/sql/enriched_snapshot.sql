-- Each facility's newest valid period beside its facility and borrower.
SELECT * FROM enriched_history QUALIFY period_end_date = max(period_end_date) OVER (PARTITION BY facility_id)
