WITH origins AS (
    SELECT c.profile, c.hash_a AS hash, r.record_id AS first_record_id, r.feed AS first_feed, c.distance
    FROM close_hashes c JOIN sound_records r ON r.profile = c.profile AND r.hash = c.hash_b
    QUALIFY row_number() OVER (PARTITION BY c.profile, c.hash_a ORDER BY r.hashed_at, r.record_id) = 1
)
SELECT record_id, first_record_id, first_feed, distance, record_id = first_record_id AS is_first
FROM sound_records JOIN origins USING (profile, hash)
