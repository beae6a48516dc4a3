"""Row numbering, running totals and forward fill over sequences too long for a single task.

A window partitioned by file or run would put all of its rows into one task. Instead, each sequence
is split into chunks that are processed independently, then combined with offsets from preceding
chunks, computed from a summary with one row per chunk. Keys must not be null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pqrmill.scaling.copies import CHUNK, PACKED, pack_rows
from pqrmill.storage import materialize

CHUNK_BITS = 12


def chunk_of(position: str) -> Column:
    """Return a position's chunk index, where each chunk spans 4,096 consecutive positions."""
    return F.shiftright(position, CHUNK_BITS)


def add_row_numbers(
    rows: DataFrame, keys: Sequence[str], position: str, output_col: str, start: int
) -> DataFrame:
    """Deduplicate and number each key's rows, ordered by an integer such as a line number."""
    packed_chunks = pack_rows(rows, keys, position, CHUNK_BITS)
    chunk_sizes = packed_chunks.select(*keys, CHUNK, F.size(PACKED).alias(output_col))
    row_number = (
        F.zeroifnull(f"_earlier.{output_col}") + F.col("_index") + start
    ).alias(output_col)
    return (
        packed_chunks.join(
            _compute_chunk_offsets(chunk_sizes, keys, [output_col], []),
            [*keys, CHUNK],
            "left",
        )
        .select(*keys, "_earlier", F.posexplode(PACKED).alias("_index", "_row"))
        .select(*keys, "_row.*", row_number)
    )


def accumulate_by_position(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    sums: Mapping[str, Column],
    latest: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate rows and add cumulative columns, ordered by an integer such as a line number.

    Each entry of `sums` becomes a running total that includes the current row. Each entry of
    `latest` becomes a column forward-filled with the last non-null value.
    """
    chunked_rows = pack_rows(rows, keys, position, CHUNK_BITS).select(
        *keys, CHUNK, F.inline(PACKED)
    )
    return _accumulate(
        chunked_rows.select(*rows.columns, CHUNK), keys, [position], sums, latest or {}
    )


def accumulate_by_order(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add running totals over any unique sort order, using balanced range partitions as chunks."""
    chunked_rows = rows.repartitionByRange(*keys, *order_by).withColumn(
        CHUNK, F.spark_partition_id()
    )
    # Materialize because the range boundaries would otherwise be resampled on every evaluation.
    return _accumulate(materialize(chunked_rows), keys, order_by, sums, {})


def _compute_chunk_offsets(
    chunk_summaries: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    latest: Sequence[str],
) -> DataFrame:
    """Aggregate the chunks preceding each chunk into an `_earlier` struct.

    The first chunk of each key is omitted, so only the rare multi-chunk sequences produce rows.
    """
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(CHUNK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(
        F.count("*").over(preceding_window).alias("n_chunks"),
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(
            F.last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in latest
        ),
    )
    return chunk_summaries.select(*keys, CHUNK, offsets.alias("_earlier")).filter(
        "_earlier.n_chunks > 0"
    )


def _accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    latest: Mapping[str, Column],
) -> DataFrame:
    rows = rows.withColumns({**sums, **latest})
    chunk_summaries = rows.groupBy(*keys, CHUNK).agg(
        *(F.sum(name).alias(name) for name in sums),
        *(
            F.max_by(name, F.when(F.isnotnull(name), F.struct(*order_by))).alias(name)
            for name in latest
        ),
    )
    running_window = (
        Window.partitionBy(*keys, CHUNK)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: F.sum(name).over(running_window) + F.zeroifnull(f"_earlier.{name}")
        for name in sums
    }
    forward_filled = {
        name: F.coalesce(
            F.last(name, ignorenulls=True).over(running_window), f"_earlier.{name}"
        )
        for name in latest
    }
    return (
        rows.join(
            _compute_chunk_offsets(chunk_summaries, keys, list(sums), list(latest)),
            [*keys, CHUNK],
            "left",
        )
        .withColumns({**running_totals, **forward_filled})
        .select(*rows.columns)
        .drop(CHUNK)
    )
