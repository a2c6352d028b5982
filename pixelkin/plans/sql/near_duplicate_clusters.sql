WITH RECURSIVE connected(profile, hash, other) AS (
    SELECT profile, hash, hash FROM recorded_hashes
    UNION
    SELECT c.profile, c.hash, step.hash_b
    FROM connected c JOIN close_hashes step ON step.profile = c.profile AND step.hash_a = c.other
)
SELECT profile, hash, cluster_hash,
       count(*) OVER cluster AS cluster_hashes,
       (sum(records) OVER cluster)::BIGINT AS cluster_records
FROM (SELECT profile, hash, min(other) AS cluster_hash FROM connected GROUP BY ALL)
JOIN recorded_hashes USING (profile, hash)
WINDOW cluster AS (PARTITION BY profile, cluster_hash)
