-- The feature table when the merged history takes the place of the valid one.
WITH valid_transactions AS (SELECT * FROM merged_history)
SELECT *, facility_id IN (SELECT facility_id FROM routed_records WHERE status = 'accepted') AS refreshed
FROM ({feature_table})
