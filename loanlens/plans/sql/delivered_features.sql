-- The feature table when the delivered files take the place of the three tables.
WITH borrowers AS (SELECT * FROM delivered_borrowers),
    facilities AS (SELECT * FROM delivered_facilities),
    loan_transactions AS (SELECT * FROM delivered_transactions)
SELECT * FROM ({feature_table})
