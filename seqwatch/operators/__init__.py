"""DataFrame operators: ordered lookups, sequence matching, decoding, merges."""
