SELECT profile, n::INT AS bit_no, count(*) AS hashes, sum(get_bit(bits, n::INT))::BIGINT AS ones, ones / hashes AS share
FROM recorded_hashes, range(256) AS places(n)
GROUP BY profile, n
