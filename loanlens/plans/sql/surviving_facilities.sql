-- One row per facility id: the first by the other columns.
SELECT * FROM facilities
QUALIFY row_number() OVER (
    PARTITION BY facility_id
    ORDER BY borrower_id NULLS LAST, facility_type NULLS LAST, credit_limit NULLS LAST, interest_rate NULLS LAST,
        disbursement_date NULLS LAST, maturity_date NULLS LAST, collateral_value NULLS LAST
) = 1
