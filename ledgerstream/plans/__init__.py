"""End-to-end jobs taking ``(spark, data_dir)`` and returning a DataFrame."""
