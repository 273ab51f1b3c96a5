"""Predefined jobs that run on a data directory.

Each job takes a SparkSession and the data directory and returns a DataFrame. Jobs that write output accept an
`output_dir`, which defaults to a job- and dataset-specific directory under `spark.checkpoint.dir`.
"""
