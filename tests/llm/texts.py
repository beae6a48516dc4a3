"""Helpers for building small synthetic test documents."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "row doc_order text_hash score Predicted secrets hits lines line digest node tokens result "
    "segments kept n_lines contaminated licence payload header id"
).split()


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (`doc_id`, `text`) rows."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CLASHING_COLUMNS, "odd.name"]}
    )


def words(count: int, seed: int) -> list[str]:
    """Generate random words that are distinct with high probability."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=7)) for _ in range(count)
    ]


def make_prose(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
