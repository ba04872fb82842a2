-- The slot that each facility sets in each one-hot block.
SELECT facility_id, (dense_rank() OVER (ORDER BY block, category_index) - 1)::INTEGER AS slot, column_name AS predictor,
    1::DOUBLE AS value
FROM categorical_predictors JOIN index_categories USING (column_name, category)
WHERE train_rows > 0
