"""Named end-to-end jobs over a table folder, and their DuckDB reference SQL."""
