-- The typed rows of all borrower files.
SELECT texts[1] AS borrower_id, texts[2] AS industry, texts[3] AS risk_tier, doubles[4] AS annual_revenue,
    integers[5] AS years_in_business, dates[6] AS onboarding_date
FROM csv_cells WHERE file_name = 'borrowers.csv'
