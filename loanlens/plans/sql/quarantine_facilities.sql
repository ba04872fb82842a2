-- Surviving facilities that fail a rule, with the rules they fail.
SELECT f.*, concat_ws(';',
    CASE WHEN f.facility_id IS NULL THEN 'missing_id' END,
    CASE WHEN b.borrower_id IS NULL THEN 'invalid_borrower' END,
    CASE WHEN f.credit_limit IS NULL OR f.credit_limit <= 0 THEN 'bad_limit' END,
    CASE WHEN f.disbursement_date IS NULL THEN 'missing_disbursement' END
) AS reasons
FROM surviving_facilities f
LEFT JOIN valid_borrowers b ON f.borrower_id = b.borrower_id
WHERE reasons <> ''
