SELECT record_id,
       CASE WHEN hash IS NOT NULL
            THEN '[' || array_to_string([array_to_string(digits[n + 1 : n + 37], ' ') FOR n IN range(0, 256, 37)],
                                        chr(10) || ' ') || ']' END AS bit_text,
       hash AS parsed_hash
FROM (SELECT *, string_split(unhex(hash)::BIT::VARCHAR, '') AS digits FROM checked_records)
