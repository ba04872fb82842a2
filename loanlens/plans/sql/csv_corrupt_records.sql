-- Data lines with the wrong number of cells or an unreadable cell.
WITH layouts(file_name, names, kinds) AS (
    VALUES
    ('borrowers.csv', ['borrower_id', 'industry', 'risk_tier', 'annual_revenue', 'years_in_business', 'onboarding_date'],
        ['text', 'text', 'text', 'double', 'integer', 'date']),
    ('facilities.csv', ['facility_id', 'borrower_id', 'facility_type', 'credit_limit', 'interest_rate',
            'disbursement_date', 'maturity_date', 'collateral_value'],
        ['text', 'text', 'text', 'double', 'double', 'date', 'date', 'double']),
    ('transactions.csv', ['facility_id', 'period_end_date', 'scheduled_payment', 'actual_payment',
            'outstanding_exposure', 'days_past_due'],
        ['text', 'date', 'double', 'double', 'double', 'integer'])
)
SELECT line_id, delivery, file_name, line_no, line_text,
    CASE WHEN len(texts) < len(names) THEN 'too_few_cells' WHEN len(texts) > len(names) THEN 'too_many_cells'
        ELSE 'bad_cell' END AS problem,
    nullif(array_to_string([
        names[i] FOR i IN generate_series(1, len(names))
        IF texts[i] IS NOT NULL AND CASE kinds[i] WHEN 'date' THEN dates[i] IS NULL
            WHEN 'integer' THEN integers[i] IS NULL WHEN 'double' THEN doubles[i] IS NULL ELSE false END
    ], ','), '') AS bad_columns
FROM csv_cells JOIN layouts USING (file_name)
WHERE problem <> 'bad_cell' OR bad_columns IS NOT NULL
