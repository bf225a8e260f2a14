"""Runnable jobs.  Each job takes a SparkSession and the folder that holds
the delivery tables (one Parquet file per table) and returns a DataFrame."""
