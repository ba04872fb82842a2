-- Each facility's snapshot with the newest bureau score known by then.
SELECT borrower_id, f.facility_id, period_end_date, risk_tier, dpd_bucket, utilization_ratio, label, risk_score,
    score_date, outstanding_exposure
FROM labelled_features f ASOF JOIN usable_scores s ON f.facility_id = s.facility_id AND period_end_date >= score_date
