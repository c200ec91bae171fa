"""Batch jobs that chain operators, write tables and validate the output."""
