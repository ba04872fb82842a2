-- Valid rows that each plausibility rule would reject. Null fails a rule.
SELECT rule_name, table_name, checked_rows, checked_rows - passed AS failed_rows
FROM (
    SELECT 'unknown_tier' AS rule_name, 'borrowers' AS table_name, count(*) AS checked_rows,
        count(*) FILTER (risk_tier IN ('Prime', 'Near-Prime', 'Subprime')) AS passed
    FROM valid_borrowers
    UNION ALL
    SELECT 'unknown_type', 'facilities', count(*), count(*) FILTER (facility_type IN ('Term Loan', 'Revolver', 'ABL'))
    FROM valid_facilities
    UNION ALL
    SELECT 'rate_out_of_range', 'facilities', count(*), count(*) FILTER (interest_rate BETWEEN 0 AND 1)
    FROM valid_facilities
    UNION ALL
    SELECT 'matures_before_disbursement', 'facilities', count(*), count(*) FILTER (maturity_date >= disbursement_date)
    FROM valid_facilities
    UNION ALL
    SELECT 'negative_dpd', 'transactions', count(*), count(*) FILTER (days_past_due >= 0) FROM valid_transactions
    UNION ALL
    SELECT 'negative_payment', 'transactions', count(*), count(*) FILTER (actual_payment >= 0) FROM valid_transactions
    UNION ALL
    SELECT 'period_before_disbursement', 'transactions', count(*), count(*) FILTER (period_end_date >= disbursement_date)
    FROM valid_transactions JOIN valid_facilities USING (facility_id)
)
