"""Column-level helpers: JSON parsing and canonical text, code decoding."""
