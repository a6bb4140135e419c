"""Complete jobs: each query function takes ``(spark, folder)`` and returns a
DataFrame; each ``run_*`` job takes input and output paths."""
