-- One row per borrower id: the first by the other columns.
SELECT * FROM borrowers
QUALIFY row_number() OVER (
    PARTITION BY borrower_id
    ORDER BY industry NULLS LAST, risk_tier NULLS LAST, annual_revenue NULLS LAST, years_in_business NULLS LAST,
        onboarding_date NULLS LAST
) = 1
