"""The jobs, one module per data source. Each public function takes ``(spark, tables_dir)``
(or DataFrames) and returns a DataFrame, so it runs without a network on landed data."""
