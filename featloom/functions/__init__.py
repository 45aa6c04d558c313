"""Column expressions: each function takes and returns a ``Column`` and starts no job."""
