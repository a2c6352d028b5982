WITH bit_columns AS (
    SELECT profile, n::INT AS bit_no, count(*)::HUGEINT AS hashes, sum(get_bit(bits, n::INT)) AS ones,
           string_agg(get_bit(bits, n::INT), '' ORDER BY hash)::BIT AS down_all_hashes
    FROM recorded_hashes, range(256) AS places(n)
    GROUP BY profile, n
)
SELECT profile, a.bit_no AS bit_a, b.bit_no AS bit_b,
       bit_count(a.down_all_hashes & b.down_all_hashes) AS both_set,
       (hashes * both_set - a.ones * b.ones)
           / nullif(sqrt(a.ones * (hashes - a.ones) * b.ones * (hashes - b.ones)), 0) AS correlation
FROM bit_columns a JOIN bit_columns b USING (profile, hashes)
WHERE a.bit_no < b.bit_no
