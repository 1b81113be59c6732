"""Predefined batch queries and jobs.

Each takes a SparkSession and a data directory and returns a DataFrame. Jobs also write output and
accept an output directory, which defaults to a new directory in the shared scratch space.
"""
