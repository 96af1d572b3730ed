"""Entry points for all jobs and reports. Each takes a SparkSession and a directory of input tables.

``data_dir`` contains ``<table>.parquet`` for each table in :data:`barmill.schemas.INPUT_TABLES`.
Inputs are never modified. Queries that write output use a new directory under the
cluster's shared scratch directory and return the data read back from it.
"""
