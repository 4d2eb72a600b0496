"""Reusable DataFrame operators: versions, merges, join shapes, schema handling and checks."""
