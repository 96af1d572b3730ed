"""Batch jobs that chain operators, write tables and report their results."""
