-- Nulls and distinct values per raw column.
SELECT table_name, column_name, row_count, row_count - counts[1] AS null_count,
    null_count / nullif(row_count, 0) AS null_rate, counts[2] AS distinct_count
FROM (
    SELECT 'borrowers', * FROM (
        UNPIVOT (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM borrowers) ON COLUMNS(*))
    UNION ALL SELECT 'facilities', * FROM (
        UNPIVOT (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM facilities) ON COLUMNS(*))
    UNION ALL SELECT 'transactions', * FROM (
        UNPIVOT (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM loan_transactions) ON COLUMNS(*))
) AS profiles(table_name, column_name, counts)
JOIN profile_row_counts USING (table_name)
