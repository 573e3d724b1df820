"""Column-level parsing, decoding and scalar helpers (all JVM-side expressions)."""
