"""Column expressions for strict JSON parsing, UTC timestamps, object keys and payload compression."""
