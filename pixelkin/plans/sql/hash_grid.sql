SELECT record_id, CASE WHEN hash IS NOT NULL THEN [bits[n + 1 : n + 16] FOR n IN range(0, 256, 16)] END AS grid
FROM (SELECT *, string_split(unhex(hash)::BIT::VARCHAR, '')::INT[] AS bits FROM checked_records)
