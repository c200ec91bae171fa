"""Predefined jobs and reports. Each takes a SparkSession and the input data directory.

A query reads the raw inputs and computes only what its result requires. Queries that write
tables use a new directory under ``spark.checkpoint.dir``. To set the output location, or to run
many queries against one build, use the jobs in ``viewtrail.plans`` and ``viewtrail.streaming``.
"""
