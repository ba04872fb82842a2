-- The typed rows of all transaction files.
SELECT texts[1] AS facility_id, dates[2] AS period_end_date, doubles[3] AS scheduled_payment,
    doubles[4] AS actual_payment, doubles[5] AS outstanding_exposure, integers[6] AS days_past_due
FROM csv_cells WHERE file_name = 'transactions.csv'
