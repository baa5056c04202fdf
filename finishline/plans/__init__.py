"""Batch jobs.

Every job takes a SparkSession and the input table folder, and returns a DataFrame. Jobs that
write output also take ``output_dir``; if it is omitted, they write to a new folder under
``spark.checkpoint.dir``. Each ``*_sql`` module holds DuckDB reference queries for the exact
results of the matching job module, which the tests compare against the Spark output.
"""
