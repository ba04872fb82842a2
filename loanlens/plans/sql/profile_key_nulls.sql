-- Nulls per key column.
SELECT * EXCLUDE (distinct_count) FROM profile_columns
WHERE column_name IN ('facility_id', 'period_end_date') OR (table_name = 'borrowers' AND column_name = 'borrower_id')
