SELECT record_id,
       hash,
       unhex(hash[1:16])::BIT::BIGINT AS word_0,
       unhex(hash[17:32])::BIT::BIGINT AS word_1,
       unhex(hash[33:48])::BIT::BIGINT AS word_2,
       unhex(hash[49:64])::BIT::BIGINT AS word_3,
       bit_count(unhex(hash)::BIT)::INT AS ones
FROM checked_records
