-- Kept and rejected transaction rows per delivery.
SELECT delivery, count(*) FILTER (kept) AS kept_rows, count(*) FILTER (kept IS NOT TRUE) AS rejected_rows,
    sum(doubles[5]) FILTER (kept) AS kept_exposure, max(dates[2]) FILTER (kept) AS last_period
FROM (
    SELECT *, texts[1] IS NOT NULL AND dates[2] IS NOT NULL AND doubles[5] >= 0 AND integers[6] IS NOT NULL AS kept
    FROM csv_cells WHERE file_name = 'transactions.csv'
)
GROUP BY delivery
