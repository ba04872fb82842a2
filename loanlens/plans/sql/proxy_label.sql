-- High risk means 60 or more days past due, or later than three periods ago.
SELECT facility_id, period_end_date, days_past_due, rolled_worse_3mo,
    (days_past_due >= 60 OR rolled_worse_3mo = 1)::INTEGER AS label
FROM latest_snapshot
