"""Column-level functions: record schemas, payload decoding, text tokens and Avro."""
