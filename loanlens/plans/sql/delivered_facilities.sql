-- The typed rows of all facility files.
SELECT texts[1] AS facility_id, texts[2] AS borrower_id, texts[3] AS facility_type, doubles[4] AS credit_limit,
    doubles[5] AS interest_rate, dates[6] AS disbursement_date, dates[7] AS maturity_date, doubles[8] AS collateral_value
FROM csv_cells WHERE file_name = 'facilities.csv'
