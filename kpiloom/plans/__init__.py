"""Ready-made jobs: each function takes ``(spark, base_dir)`` and returns a lazy DataFrame."""
