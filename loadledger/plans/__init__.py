"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that write output take an ``output_dir``, which defaults to a new directory in the shared workspace.
"""
