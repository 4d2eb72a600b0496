"""Reading source tables and writing stored tables (Parquet, CSV seeds, JDBC)."""
