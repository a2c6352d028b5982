SELECT entry_id, record_id, img_path, distance
FROM watched_distances JOIN sound_records USING (profile, hash)
WHERE distance <= 31
