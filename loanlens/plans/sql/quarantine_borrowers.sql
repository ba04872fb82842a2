-- Surviving borrowers that fail a rule, with the rules they fail.
SELECT *, concat_ws(';',
    CASE WHEN borrower_id IS NULL THEN 'missing_id' END,
    CASE WHEN annual_revenue IS NULL OR annual_revenue <= 0 THEN 'bad_revenue' END
) AS reasons
FROM surviving_borrowers
WHERE reasons <> ''
