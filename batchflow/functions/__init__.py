"""Column-level building blocks: schemas, lenient casts, JSON parsing, text."""
