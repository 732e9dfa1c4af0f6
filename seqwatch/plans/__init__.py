"""Ready-made jobs. Each takes ``(spark, base)`` — ``base`` being the folder
that holds the parquet tables — and returns a DataFrame."""
