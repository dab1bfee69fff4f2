"""End-to-end jobs over the archive's tables in one folder, each with its DuckDB statement."""
