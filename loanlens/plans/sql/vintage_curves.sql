-- Every facility of a cohort is looked at in every month of the cohort's life.
WITH lives AS (
    SELECT date_trunc('quarter', disbursement_date)::DATE AS cohort_start, max(vintage_months) AS last_age,
        min(vintage_months) FILTER (days_past_due >= 90) AS default_age
    FROM enriched_history WHERE vintage_months >= 0 GROUP BY facility_id, disbursement_date
), ages AS (
    SELECT cohort_start, unnest(generate_series(0, max(last_age)))::INTEGER AS months_on_book
    FROM lives GROUP BY cohort_start
)
SELECT cohort_start, months_on_book, count(*) AS cohort_size,
    count(*) FILTER (last_age >= months_on_book) AS observed_count,
    count(*) FILTER (default_age <= months_on_book) AS cum_defaults, cum_defaults / cohort_size AS cum_default_rate
FROM ages JOIN lives USING (cohort_start)
GROUP BY cohort_start, months_on_book
