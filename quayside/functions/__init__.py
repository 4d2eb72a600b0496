"""Column expressions: JSON fields, day boundaries and keys, text cleansing."""
