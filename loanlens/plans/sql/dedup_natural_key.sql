-- One row per facility and period: the first by the other columns, with the number of copies.
SELECT *, count(*) OVER (PARTITION BY facility_id, period_end_date) AS copies
FROM loan_transactions
QUALIFY row_number() OVER (
    PARTITION BY facility_id, period_end_date
    ORDER BY scheduled_payment NULLS LAST, actual_payment NULLS LAST, outstanding_exposure NULLS LAST,
        days_past_due NULLS LAST
) = 1
