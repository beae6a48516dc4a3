"""Batch jobs. Each takes a SparkSession and a corpus directory and returns a DataFrame.

Jobs that write tables or files also take an `output_dir`. If it is omitted, they write to scratch
space that lasts for the lifetime of the application. The `sql` directory has plain SQL equivalents
for many of the results.
"""
