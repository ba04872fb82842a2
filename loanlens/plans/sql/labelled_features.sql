-- The feature table with each facility's label and side of the split.
SELECT f.*, label, split
FROM feature_table f JOIN proxy_label USING (facility_id) JOIN train_test_split USING (facility_id)
