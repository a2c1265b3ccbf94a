"""Batch jobs.

Every job takes a Spark session and the input table directory, and returns its main result as a DataFrame.
Jobs that also write tables, documents or models take an ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
