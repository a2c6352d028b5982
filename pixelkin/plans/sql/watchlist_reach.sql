WITH RECURSIVE reached(profile, hash, hops, entry_id) USING KEY (profile, hash) AS (
    SELECT profile, hash, 1, min(entry_id) FROM watched_distances WHERE distance <= 15 GROUP BY profile, hash
    UNION ALL
    SELECT r.profile, step.hash_b, min(r.hops) + 1, min(r.entry_id)
    FROM reached r JOIN close_hashes step ON step.profile = r.profile AND step.hash_a = r.hash
    ANTI JOIN recurring.reached seen ON seen.profile = step.profile AND seen.hash = step.hash_b
    GROUP BY r.profile, step.hash_b
)
SELECT profile, hash, hops, entry_id, records FROM reached JOIN recorded_hashes USING (profile, hash)
