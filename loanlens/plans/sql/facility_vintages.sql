-- Months on book at each facility's snapshot.
SELECT facility_id, period_end_date, disbursement_date, vintage_months FROM enriched_snapshot
