-- The latest snapshots when the merged history takes the place of the valid one.
WITH valid_transactions AS (SELECT * FROM merged_history)
SELECT * FROM ({latest_snapshot})
