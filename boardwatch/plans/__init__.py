"""Spark jobs over the job board tables. Each takes `(spark, data_dir)` and returns a DataFrame."""
