-- Every valid period beside its facility and borrower. Between two month ends, the days of the month do not count.
SELECT *,
    trunc(
        date_diff('month', disbursement_date, period_end_date)
        + CASE WHEN period_end_date = last_day(period_end_date) AND disbursement_date = last_day(disbursement_date)
            THEN 0 ELSE (day(period_end_date) - day(disbursement_date)) / 31 END
    )::INTEGER AS vintage_months,
    outstanding_exposure / credit_limit AS utilization_ratio
FROM rolling_features JOIN valid_facilities USING (facility_id) JOIN valid_borrowers USING (borrower_id)
