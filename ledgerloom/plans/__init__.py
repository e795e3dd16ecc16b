"""Composed jobs. Each public function of the form ``job(spark, tables_dir)`` reads the input
tables stored as ``<tables_dir>/<name>.parquet`` and returns the job's result DataFrame."""
