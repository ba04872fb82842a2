-- The sizes of the job's outputs once the book has been through CSV, where empty text reads as null.
WITH stored_borrowers AS (SELECT * FROM borrowers),
    stored_facilities AS (SELECT * FROM facilities),
    stored_transactions AS (SELECT * FROM loan_transactions)
SELECT * FROM (
    WITH borrowers AS (
        SELECT * REPLACE (
            nullif(borrower_id, '') AS borrower_id, nullif(industry, '') AS industry, nullif(risk_tier, '') AS risk_tier
        ) FROM stored_borrowers
    ), facilities AS (
        SELECT * REPLACE (
            nullif(facility_id, '') AS facility_id, nullif(borrower_id, '') AS borrower_id,
            nullif(facility_type, '') AS facility_type
        ) FROM stored_facilities
    ), loan_transactions AS (
        SELECT * REPLACE (nullif(facility_id, '') AS facility_id) FROM stored_transactions
    )
    SELECT * FROM ({output_sizes})
)
