SELECT record_id, img_path, profile, previous_record_id, distance,
       row_number() OVER (PARTITION BY img_path, profile ORDER BY hashed_at, record_id) AS change_no
FROM (SELECT *, lag(record_id) OVER history AS previous_record_id,
             bit_count(xor(bits, lag(bits) OVER history))::INT AS distance
      FROM sound_records
      WINDOW history AS (PARTITION BY img_path, profile ORDER BY hashed_at, record_id))
WHERE distance > 0
