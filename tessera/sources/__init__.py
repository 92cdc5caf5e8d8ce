"""Reading source tables and writing result tables (Parquet folders and JDBC databases)."""
