"""Job entry points. Each takes a SparkSession and a source, and returns its main result.

A source is a folder of Parquet extracts or any `shoal.sources.tables.Tables`. Jobs that publish
also take an `output` location, which defaults to a new folder under `spark.checkpoint.dir`.
"""
