"""Models trained on the corpus.

A fitted model is a table: it is saved as Parquet and applied to new data with a join.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(key: str) -> Column:
    """Flag one in five IDs as the holdout set, used to evaluate a model on unseen data."""
    return F.pmod(key, F.lit(5)) == 4
