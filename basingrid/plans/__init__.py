"""End-to-end jobs. Each takes ``(spark, folder)``, where ``folder`` holds the
archive's tables as ``<name>.parquet``, and returns a DataFrame."""
