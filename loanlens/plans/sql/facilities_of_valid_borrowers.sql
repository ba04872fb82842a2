-- Surviving facilities whose borrower is valid.
SELECT * FROM surviving_facilities WHERE borrower_id IN (SELECT borrower_id FROM valid_borrowers)
