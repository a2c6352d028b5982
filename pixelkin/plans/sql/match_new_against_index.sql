WITH best AS (
    SELECT profile, hash_a AS hash, hash_b AS match_hash, distance
    FROM close_hashes
    SEMI JOIN (SELECT profile, hash AS hash_b FROM sound_records WHERE received_at < TIMESTAMP '2024-03-22')
        USING (profile, hash_b)
    QUALIFY row_number() OVER (PARTITION BY profile, hash_a ORDER BY distance, hash_b) = 1
)
SELECT record_id, profile,
       CASE WHEN distance = 0 THEN 'known' WHEN distance > 0 THEN 'near' ELSE 'new' END AS status,
       match_hash, distance
FROM sound_records LEFT JOIN best USING (profile, hash)
WHERE received_at >= TIMESTAMP '2024-03-22'
