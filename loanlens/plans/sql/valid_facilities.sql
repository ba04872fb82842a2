-- Facilities of valid borrowers that have an id, a positive limit and a disbursement date.
SELECT * FROM facilities_of_valid_borrowers
WHERE facility_id IS NOT NULL AND credit_limit > 0 AND disbursement_date IS NOT NULL
