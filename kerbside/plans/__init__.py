"""Batch jobs, grouped by domain.

Each job is a function that takes a SparkSession and the source table directory and returns a DataFrame. Jobs
that persist state also take a `store_dir`. A `.sql` file named after a job holds the equivalent DuckDB
query; the tests compare the two results.
"""
