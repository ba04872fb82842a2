-- Surviving transactions whose facility is valid.
SELECT * EXCLUDE (copies) FROM dedup_natural_key WHERE facility_id IN (SELECT facility_id FROM valid_facilities)
