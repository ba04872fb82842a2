-- Up to 24 instalments per facility. Going through text rounds a double as it is written, not as it is stored.
SELECT facility_id, n::INTEGER AS period_no, disbursement_date + 30 * period_no AS due_date,
    CASE WHEN credit_limit < 1e15 THEN round(try_cast(credit_limit::VARCHAR AS DECIMAL(24, 2)) * 0.03, 2)
    END::DECIMAL(18, 2) AS instalment
FROM valid_facilities, range(24) AS periods(n)
WHERE due_date <= DATE '2024-12-31'
