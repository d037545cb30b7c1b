"""Runnable jobs: each takes ``(spark, data_dir)``, reads the raw extracts of
that folder and returns the job's result as a lazy DataFrame."""
