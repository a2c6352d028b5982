WITH RECURSIVE live AS (
    SELECT state, profile, hash, count(*) AS paths
    FROM (SELECT * FROM sound_records, (VALUES ('old'), ('new')) AS states(state)
          WHERE state = 'new' OR received_at < TIMESTAMP '2024-03-22'
          QUALIFY row_number() OVER (PARTITION BY state, img_path, profile ORDER BY hashed_at DESC, record_id DESC) = 1)
    GROUP BY ALL
),
connected(state, profile, hash, other) AS (
    SELECT state, profile, hash, hash FROM live
    UNION
    SELECT c.state, c.profile, c.hash, step.hash_b
    FROM connected c
    JOIN close_hashes step ON step.profile = c.profile AND step.hash_a = c.other
    JOIN live ON live.state = c.state AND live.profile = c.profile AND live.hash = step.hash_b
),
named AS (
    SELECT profile, hash,
           min(other) FILTER (state = 'old') AS old_cluster,
           min(other) FILTER (state = 'new') AS new_cluster,
           coalesce(max(paths) FILTER (state = 'new'), 0) AS paths
    FROM connected JOIN live USING (state, profile, hash)
    GROUP BY ALL
)
SELECT *,
       new_cluster IS NOT NULL
           AND count(DISTINCT old_cluster) OVER (PARTITION BY profile, new_cluster) > 1 AS is_merged,
       old_cluster IS NOT NULL
           AND count(DISTINCT new_cluster) OVER (PARTITION BY profile, old_cluster) > 1 AS is_split
FROM named
