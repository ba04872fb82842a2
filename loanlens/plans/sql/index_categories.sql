-- Training values are numbered by falling frequency; all others get the next number.
SELECT column_name, category,
    CASE WHEN known THEN row_number() OVER (PARTITION BY column_name, known ORDER BY train_rows DESC, category) - 1
        ELSE count(*) FILTER (known) OVER (PARTITION BY column_name) END::INTEGER AS category_index,
    train_rows, test_rows
FROM (
    SELECT column_name, category, count(*) FILTER (split = 'train') AS train_rows,
        count(*) FILTER (split = 'test') AS test_rows, category IS NOT NULL AND train_rows > 0 AS known
    FROM categorical_predictors GROUP BY column_name, category
)
