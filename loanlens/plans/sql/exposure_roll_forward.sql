-- Each facility's first balance and later movements, folded one by one with a floor at zero.
WITH amounts AS (
    SELECT facility_id, period_end_date, row_number() OVER (PARTITION BY facility_id ORDER BY period_end_date) AS place,
        (CASE WHEN abs(outstanding_exposure) < 1e15 THEN outstanding_exposure ELSE 0 END)::VARCHAR::DECIMAL(24, 2)
            AS reported_exposure,
        (CASE WHEN abs(actual_payment) < 1e15 THEN actual_payment ELSE 0 END)::VARCHAR::DECIMAL(24, 2) AS paid,
        round((CASE WHEN credit_limit < 1e15 THEN credit_limit ELSE 0 END)::VARCHAR::DECIMAL(24, 2) * 0.01, 2)
            AS adjustment
    FROM valid_transactions JOIN valid_facilities USING (facility_id)
)
SELECT facility_id, period_end_date, reported_exposure,
    list_reduce(steps, lambda balance, step: greatest(balance + step, 0)::DECIMAL(24, 2)) AS rolled_balance,
    (reported_exposure - rolled_balance)::DECIMAL(24, 2) AS drift
FROM (
    SELECT *, list((CASE WHEN place = 1 THEN reported_exposure ELSE adjustment - paid END)::DECIMAL(24, 2)) OVER (
        PARTITION BY facility_id ORDER BY period_end_date
    ) AS steps
    FROM amounts
)
