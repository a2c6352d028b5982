"""Column functions for image decoding, individual hashing stages, fused hashing and hash encodings."""
