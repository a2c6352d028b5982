SELECT img_path, profile, record_id, hash, hashed_at,
       min(hashed_at) OVER (PARTITION BY img_path, profile) AS first_hashed_at
FROM sound_records
QUALIFY row_number() OVER (PARTITION BY img_path, profile ORDER BY hashed_at DESC, record_id DESC) = 1
