"""Helpers for keying documents, running vectorised functions on text and attaching results."""

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pqrmill.llm.text_blocks import BLOCK_BYTES, iter_block_slices

DOC_KEY = ["doc_order", "text_hash"]
DOC_KEY_SCHEMA = "doc_order bigint, text_hash bigint"
NULLS_LAST_ORDER = 2**63 - 1


def packed(docs: DataFrame) -> DataFrame:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return docs.select(F.struct("*").alias("row"))


def text_or_empty() -> Column:
    """Return the text of a packed row, replacing null with an empty string."""
    return F.coalesce(F.col("row.text").cast("string"), F.lit(""))


def to_sort_key(id_col: str) -> Column:
    """Convert an id column to a non-null sort key that orders null ids last."""
    return F.coalesce(F.col(id_col).cast("bigint"), F.lit(NULLS_LAST_ORDER))


def add_doc_key(docs: DataFrame) -> DataFrame:
    """Pack the rows and add the `DOC_KEY` columns that identify and order documents.

    Documents are ordered by `doc_id`, nulls last. Different texts with the same id are distinct
    documents, ordered by text hash. Rows with the same id and text are the same document.
    """
    return packed(docs).select(
        to_sort_key("row.doc_id").alias("doc_order"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
        "row",
    )


def unpack_with_results(rows: DataFrame, **results: Column) -> DataFrame:
    """Unpack the `row` struct and append `results`, replacing any column of the same name."""
    names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in names}
    columns |= {name: F.col(f"result_{name}").alias(name) for name in results}
    result_columns = (
        result.alias(f"result_{name}") for name, result in results.items()
    )
    return rows.select("row", *result_columns).select(*columns.values())


def with_facts(rows: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Join documents on `DOC_KEY` to `facts`, which has at most one small row per document.

    `facts` grows with the corpus, so it is never broadcast. A shuffle hash join builds the hash
    table from `facts` and streams the texts, so they are neither sorted nor spilled.
    """
    return rows.join(facts.hint("shuffle_hash"), DOC_KEY, how)


def range_partition_and_sort(rows: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition rows into balanced partitions and sort within each.

    Rows with equal keys from different input partitions may end up in different output partitions.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.withColumn("split", F.spark_partition_id())
        .repartitionByRange(n_partitions, *sort_cols, "split")
        .drop("split")
        .sortWithinPartitions(*sort_cols)
    )


def lower_ascii(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def digest(value: Column) -> Column:
    """Return the first 128 bits of the SHA-256 digest, to group texts without shuffling them."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to blocks of a text column and any extra columns."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for rows in iter_block_slices(columns[0], block_bytes):
                yield func(*(column[rows] for column in columns))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    udf = F.arrow_udf(process_batches, result_type).asNondeterministic()
    return lambda *columns: udf(F.struct(*columns))


def map_text_blocks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to blocks of rows with a `text` column. It may return any number of rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["text"], block_bytes):
                yield func(batch[block])

    return rows.mapInArrow(process_batches, schema)
