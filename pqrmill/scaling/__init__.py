"""Utilities for handling data skew and distributing work evenly across the cluster.

A single file, structure, topology or run may account for a large share of all rows, as may the
duplicates of a single row. These utilities never shuffle such a group into a single task.
"""
