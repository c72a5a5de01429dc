"""Batch jobs over the enterprise tables.

Every job takes a SparkSession and the input directory, and returns its result as a DataFrame.
Jobs that also publish tables or files take an output directory, which defaults to a new directory
under ``spark.checkpoint.dir``. The ``*_sql`` modules hold the equivalent DuckDB reference queries.
"""
