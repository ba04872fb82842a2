-- A facility's side follows from the MD5 digest of the seed and its id.
SELECT facility_id, borrower_id, (('0x' || md5('42:' || facility_id)[:8])::BIGINT % 100)::INTEGER AS split_bucket,
    CASE WHEN split_bucket < 75 THEN 'train' ELSE 'test' END AS split
FROM feature_table
