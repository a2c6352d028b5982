SELECT profile, hash,
       count(*) AS records,
       count(DISTINCT img_path) AS paths,
       count(DISTINCT feed) AS feeds,
       first(record_id ORDER BY hashed_at, record_id) AS first_record_id,
       first(img_path ORDER BY hashed_at, record_id) AS first_path
FROM sound_records GROUP BY profile, hash HAVING paths > 1
