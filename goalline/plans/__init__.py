"""End-to-end jobs and entry points that take (spark, data_dir)."""
