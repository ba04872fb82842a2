-- Each file's first line against its table's columns.
WITH layouts(file_name, expected) AS (
    VALUES
    ('borrowers.csv', 'borrower_id,industry,risk_tier,annual_revenue,years_in_business,onboarding_date'),
    ('facilities.csv', 'facility_id,borrower_id,facility_type,credit_limit,interest_rate,disbursement_date,'
        || 'maturity_date,collateral_value'),
    ('transactions.csv', 'facility_id,period_end_date,scheduled_payment,actual_payment,outstanding_exposure,days_past_due')
), files AS (
    SELECT delivery, file_name, header, count(*) FILTER (is_data) AS data_lines,
        count(*) FILTER (is_data AND line_text = header) AS repeated_headers,
        translate(header, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM (
        SELECT *, line_no <> 1 AND trim(line_text, ' ') <> '' AS is_data,
            min(line_text) FILTER (line_no = 1) OVER (PARTITION BY delivery, file_name) AS header
        FROM csv_lines
    )
    GROUP BY delivery, file_name, header
)
SELECT delivery, file_name,
    CASE WHEN expected IS NULL THEN 'unknown_file' WHEN header IS NULL THEN 'missing' WHEN header = expected THEN 'ok'
        WHEN folded = expected THEN 'case_differs'
        WHEN list_sort(string_split(folded, ',')) = list_sort(string_split(expected, ',')) THEN 'reordered'
        ELSE 'wrong' END AS header_status,
    data_lines, repeated_headers
FROM files LEFT JOIN layouts USING (file_name)
