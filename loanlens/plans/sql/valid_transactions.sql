-- Transactions of valid facilities that have a date, a non-negative exposure and days past due.
SELECT * FROM transactions_of_valid_facilities
WHERE period_end_date IS NOT NULL AND outstanding_exposure >= 0 AND days_past_due IS NOT NULL
