"""Batch jobs.

Each job takes a SparkSession and the directory containing the input tables, and returns its result.
Jobs that write output use named subdirectories of `output_dir`, which defaults to a new directory
under `spark.checkpoint.dir`. The `*_sql` modules contain equivalent reference queries in plain SQL.
"""
