-- Natural keys with several rows, and how many of those differ.
SELECT * FROM (
    SELECT 'borrowers' AS table_name, borrower_id AS entity_id, NULL::DATE AS period_end_date, count(*) AS copies,
        count(DISTINCT b) AS versions
    FROM borrowers b GROUP BY borrower_id
    UNION ALL
    SELECT 'facilities', facility_id, NULL, count(*), count(DISTINCT f) FROM facilities f GROUP BY facility_id
    UNION ALL
    SELECT 'transactions', facility_id, period_end_date, count(*), count(DISTINCT t)
    FROM loan_transactions t GROUP BY facility_id, period_end_date
)
WHERE copies > 1
