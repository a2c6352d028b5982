SELECT profile, hash_a, hash_b, distance, records_a, records_b FROM close_hashes WHERE hash_a < hash_b
