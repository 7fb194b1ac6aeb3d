"""Column expressions that return null for malformed input instead of raising an error."""
