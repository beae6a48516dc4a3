"""Helpers that avoid re-evaluating expensive column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, without re-evaluating them in downstream filters.

    Predicate pushdown inlines a projected expression into every filter that uses it. Emitting the
    columns from a generator acts as an optimizer barrier and prevents this.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.withColumns(dict(columns)).select(
        *passthrough_columns, F.inline(F.array(F.struct(*columns)))
    )
