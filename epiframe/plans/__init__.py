"""Queries over a folder of tables: each takes (spark, folder, parameters...)
and returns a lazy DataFrame. SQL constants beside them state the same
results for DuckDB over the same tables, as independent checks."""
