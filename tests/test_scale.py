"""Tests for the utilities that distribute work evenly and tolerate executor loss."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pqrmill import storage
from pqrmill.operators.terms import add_term_names
from pqrmill.scaling.copies import count_atoms, deduplicate_atoms
from pqrmill.scaling.groups import fan_out_join, lookup_join, map_groups
from pqrmill.scaling.ordered import (
    add_row_numbers,
    accumulate_by_order,
    accumulate_by_position,
)
from pqrmill.sources.corpus import Corpus
from tests.build import collect_sorted

# Makes Spark plan a few kilobytes of data as it would many gigabytes.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


def make_skewed_df(spark, n_rows: int = 60_000):
    """Return a DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1_000)
    return spark.range(n_rows, numPartitions=8).withColumn("key", key)


def test_skew_join_applies_between_aggregations_on_join_key(spark, settings):
    with settings(LARGE_SCALE_CONF):
        df = make_skewed_df(spark).withColumn(
            "payload", F.md5(F.col("id").cast("string"))
        )
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], "left")
        totals_df = joined_df.groupBy("key").agg(
            F.max("count") == F.count("*"), F.max("payload")
        )
        assert all(row[1] for row in totals_df.collect())
        assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()


def test_row_numbers_running_sums_and_forward_fill_match_single_window(spark):
    df = make_skewed_df(spark).select("key", (F.col("id") - 20_000).alias("id"))
    sparse_col = F.when(F.col("id") % 21_000 == 7, F.col("id"))
    window = Window.partitionBy("key").orderBy("id")
    duplicated_df = df.union(df)

    numbered_df = add_row_numbers(duplicated_df, ["key"], "id", "number", start=1)
    accumulated_df = accumulate_by_position(
        duplicated_df, ["key"], "id", {"sum": F.col("id")}, {"rare": sparse_col}
    )

    assert collect_sorted(numbered_df) == collect_sorted(
        df.select("*", F.row_number().over(window))
    )
    expected_df = df.select(
        "*", F.sum("id").over(window), F.last(sparse_col, True).over(window)
    )
    assert collect_sorted(accumulated_df) == collect_sorted(expected_df)


def test_running_totals_follow_string_order_across_range_partitions(spark, settings):
    df = make_skewed_df(spark).withColumn("text", F.col("id").cast("string"))
    window = Window.partitionBy("key").orderBy("text")
    expected_df = df.withColumn("rank", F.row_number().over(window))
    with settings(LARGE_SCALE_CONF):
        ranked_rows = collect_sorted(
            accumulate_by_order(df, ["key"], ["text"], {"rank": F.lit(1)})
        )
    assert ranked_rows == collect_sorted(expected_df)


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark, settings):
    df = make_skewed_df(spark, 3_000)
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        sizes_df = map_groups(
            df,
            ["key"],
            lambda batch: batch.groupby("key", as_index=False).size(),
            "key long, size long",
        )
        assert collect_sorted(sizes_df) == collect_sorted(df.groupBy("key").count())


def test_counts_distinct_positions_across_full_int64_range(spark):
    positions = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    atoms_df = spark.createDataFrame(
        [(1, pos) for pos in positions * 2], "key long, atom_pos long"
    )
    counts_df = count_atoms(atoms_df, ["key"], n_negative=F.col("atom_pos") < 0)
    assert collect_sorted(counts_df) == [(1, 8, 4, -(2**63))]


def test_deduplication_preserves_negative_zero(spark):
    df = spark.createDataFrame(
        [(1, 0, -0.0), (1, 1, float("nan")), (1, 2, None)] * 9,
        "structure_id long, atom_pos long, x double",
    )
    assert (
        str(collect_sorted(deduplicate_atoms(df)))
        == "[(1, 0, -0.0), (1, 1, nan), (1, 2, None)]"
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        urlsplit(file).path.startswith(urlsplit(checkpoint_dir).path) for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpointer_retains_only_last_two_iterations(spark):
    checkpoint = storage.IterationCheckpointer()
    files = [
        urlsplit(checkpoint(spark.range(n + 1)).inputFiles()[0]).path for n in range(4)
    ]
    assert [Path(file).exists() for file in files] == [False, False, True, True]


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = storage.materialize(spark.range(3))
    with storage.scratch_scope(spark):
        scoped_file = Path(urlsplit(storage.materialize(outer_df).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists() and outer_df.count() == 3


def test_fan_out_join_spreads_hot_key_across_partitions(spark, settings):
    df = spark.range(4_000).withColumn("key", F.lit(0))
    lookup_df = spark.range(50).selectExpr("id AS value", "0 AS key")
    with settings({"spark.sql.shuffle.partitions": "16"}):
        counts_df = (
            fan_out_join(df, lookup_df, "key")
            .groupBy(F.spark_partition_id().alias("task"))
            .count()
        )
        partition_sizes = [size for (size,) in collect_sorted(counts_df, "count")]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 40_000


def test_bond_name_lookup_uses_two_joins(spark, sample_dir):
    corpus = Corpus(spark, sample_dir)
    bonds_df = add_term_names(corpus["bonded_terms"], corpus["topology_atoms"]).filter(
        "kind = 'bond'"
    )
    assert (
        bonds_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("Join LeftOuter")
        == 2
    )
