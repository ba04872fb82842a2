-- Every balance stepped through 60 periods of interest and instalments.
WITH RECURSIVE steps AS (
    SELECT risk_tier, 0 AS periods_ahead, CASE WHEN interest_rate BETWEEN 0 AND 1 THEN interest_rate ELSE 0 END AS rate,
        credit_limit * 0.03 AS instalment, 0::DOUBLE AS interest, 0::DOUBLE AS payment, outstanding_exposure AS balance
    FROM feature_table
    UNION ALL
    SELECT risk_tier, periods_ahead + 1, rate, instalment, balance * rate / 12 AS accrued,
        least(instalment, balance + accrued) AS paid, balance + accrued - paid
    FROM steps WHERE periods_ahead < 60
)
SELECT risk_tier, periods_ahead, sum(interest) AS total_interest, sum(payment) AS total_payment,
    sum(balance) AS closing_balance
FROM steps WHERE periods_ahead > 0 GROUP BY ALL
