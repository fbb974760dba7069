"""Batch jobs grouped by domain. Each takes a SparkSession and a source and returns a DataFrame."""
