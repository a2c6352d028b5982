-- Definitions that the other statements in this folder build on. DuckDB skips the unused ones.
WITH
checked_images AS (
    SELECT *,
           CASE WHEN image IS NULL THEN 'no_image'
                WHEN coalesce(image.height, 0) < 1 OR coalesce(image.width, 0) < 1 THEN 'bad_size'
                WHEN coalesce(image.nchannels, 0) NOT IN (1, 3, 4) THEN 'bad_channels'
                WHEN octet_length(image.data) = image.height::HUGEINT * image.width * image.nchannels THEN 'ok'
                ELSE 'bad_data' END AS status
    FROM pixel_images
),
valid_planes AS (
    SELECT * FROM luma_planes
    WHERE height >= 1 AND width >= 1 AND len(luma) = height::BIGINT * width
      AND len([level FOR level IN luma IF level BETWEEN 0 AND 255]) = len(luma)
),
plane_pixels AS (
    SELECT plane_id, height, width, generate_subscripts(luma, 1) - 1 AS place, unnest(luma) AS level FROM valid_planes
),
grid_cells AS (
    SELECT plane_id, profile, i, j, level
    FROM (SELECT plane_id, profile, i, j, (2 * i + 1) * tall // 128 * wide + (2 * j + 1) * wide // 128 AS place
          FROM (SELECT plane_id, 'standard' AS profile, height AS tall, width AS wide FROM valid_planes
                UNION ALL SELECT plane_id, 'fast', width, height FROM valid_planes),
               range(64) AS down(i), range(64) AS across(j))
    JOIN plane_pixels USING (plane_id, place)
),
coefficients AS (
    SELECT plane_id, u::INT AS u, v::INT AS v,
           round(sum(part * cos(pi() * (v + 1) * (2 * j + 1) / 128)), 6) + 0.0 AS coefficient
    FROM (SELECT plane_id, u, j, sum(level::DOUBLE * cos(pi() * (u + 1) * (2 * i + 1) / 128)) AS part
          FROM grid_cells, range(16) AS vertical(u) WHERE profile = 'standard' GROUP BY plane_id, u, j),
         range(16) AS horizontal(v)
    GROUP BY plane_id, u, v
),
checked_records AS (
    SELECT *,
           CASE WHEN regexp_full_match(hash_value, ' *[0-9a-fA-F]{64} *') THEN lower(trim(hash_value)) END AS hash,
           CASE WHEN img_path IS NULL THEN 'no_path'
                WHEN hashed_at IS NULL THEN 'no_time'
                WHEN coalesce(profile, '') NOT IN ('standard', 'fast') THEN 'bad_profile'
                WHEN hash_value IS NULL THEN 'no_hash'
                WHEN hash IS NULL THEN 'bad_hash'
                ELSE 'ok' END AS status
    FROM (SELECT *, count(*) AS deliveries FROM hash_records GROUP BY ALL)
),
sound_records AS (
    SELECT *, unhex(hash)::BIT AS bits FROM checked_records WHERE status = 'ok'
),
recorded_hashes AS (
    SELECT profile, hash, bits, count(*) AS records FROM sound_records GROUP BY ALL
),
-- Both ways round, and each hash with itself.
close_hashes AS (
    SELECT a.profile, a.hash AS hash_a, b.hash AS hash_b, bit_count(xor(a.bits, b.bits))::INT AS distance,
           a.records AS records_a, b.records AS records_b
    FROM recorded_hashes a JOIN recorded_hashes b USING (profile)
    WHERE distance <= 15
),
watched_distances AS (
    SELECT entry_id, profile, hash, bit_count(xor(bits, watched_bits))::INT AS distance
    FROM (SELECT *, CASE WHEN regexp_full_match(hash_value, ' *[0-9a-fA-F]{64} *')
                         THEN unhex(trim(hash_value))::BIT END AS watched_bits FROM watched_hashes)
    JOIN recorded_hashes USING (profile)
)
