-- Surviving borrowers with an id and a positive revenue.
SELECT * FROM surviving_borrowers WHERE borrower_id IS NOT NULL AND annual_revenue > 0
