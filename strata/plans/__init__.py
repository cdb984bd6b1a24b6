"""Jobs over the landing tables, each a function of (spark, root); ``*_sql`` modules hold DuckDB reference SQL for tests."""
