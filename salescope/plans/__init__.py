"""End-to-end jobs over a data folder (``jobs``) and DuckDB statements of the
results several of them must return (``expected_sql``)."""
