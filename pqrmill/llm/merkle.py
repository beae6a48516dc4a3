"""Merkle manifest of a table: a single root hash, plus a short inclusion proof for each row.

Each partition (e.g. a language) has a tree over its rows ordered by id, and a top-level tree over
these subroots produces the root. Until a level has a single node, each group of `arity` consecutive
nodes (the last may be smaller) is hashed into a parent, the SHA-256 of their concatenated hex digests.

To avoid a window over an entire tree, nodes are split into *blocks* that are whole subtrees, and
one sorted pass computes all levels of a block. Each node is stored on the row of its first leaf, so
its siblings are at fixed row offsets and can be read with lag and lead. The block roots are the
nodes of the next tier, which is about a thousand times smaller. Only built-in functions are used.
"""

import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pqrmill.llm.scratch import checkpoint_phase
from pqrmill.scaling.groups import lookup_join
from pqrmill.scaling.ordered import accumulate_by_order
from pqrmill.storage import join_path, new_scratch_path

BLOCK_NODES = 1024

_PROOF_TYPE = "array<struct<left: string, right: string>>"
_BLOCK_KEY = ["tree", "block"]


def _sha256_concat(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash a row's fields, each serialised as `<UTF-8 length>:<text>`, or `-` if null."""
    texts = (_quoted_column(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return _sha256_concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed))


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root hash from a leaf and the sibling hashes in its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: _sha256_concat(step["left"], node, step["right"]),
    )


def proof_digest(proof: Column | str) -> Column:
    """Hash all siblings in a proof, level by level and from left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return _sha256_concat(F.array_join(siblings, ""))


def _add_positions(nodes_df: DataFrame, *order_by: str) -> DataFrame:
    """Add each node's zero-based `position` within its tree."""
    numbered_df = accumulate_by_order(
        nodes_df, ["tree"], order_by, {"position": F.lit(1).cast("bigint")}
    )
    return numbered_df.withColumn("position", F.col("position") - 1)


def _compute_tree_height(nodes_df: DataFrame, arity: int) -> int:
    """Return the number of levels above these nodes in the largest tree."""
    max_position = nodes_df.agg(F.max("position")).first()[0] or 0
    return next(height for height in itertools.count() if arity**height > max_position)


def _build_subtree_proofs(nodes_df: DataFrame, arity: int, levels: int) -> DataFrame:
    """Add the `block` and the within-block `proof` to each node (`tree`, `position`, `digest`).

    The first row of each block also gets the block root in `top`. Each proof step holds the `left`
    and `right` sibling hashes.
    """
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("position")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    node = F.col("top")
    block_size = F.col("size")
    pos_in_block = F.col("position") % arity**levels
    df = nodes_df.withColumn("block", F.expr(f"position div {arity**levels}"))
    df = df.withColumns(
        {"size": F.count("*").over(full_window), "top": F.col("digest")}
    )
    for level in range(levels):
        stride, step_col = arity**level, f"step{level}"
        child_idx = F.floor(pos_in_block / stride) % arity
        group_size = F.least(
            child_idx + F.ceil((block_size - pos_in_block) / stride), F.lit(arity)
        )
        left = (
            F.when(child_idx >= offset, F.lag(node, offset * stride).over(block_window))
            for offset in range(arity - 1, 0, -1)
        )
        right = (
            F.when(
                child_idx + offset < group_size,
                F.lead(node, offset * stride).over(block_window),
            )
            for offset in range(1, arity)
        )
        siblings = F.struct(
            F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right")
        )
        is_root = (F.col("block") == 0) & (block_size <= stride)
        parent = F.when(is_root, node).when(
            child_idx == 0, _sha256_concat(node, f"{step_col}.right")
        )
        df = df.withColumn(step_col, F.when(node.isNotNull() & ~is_root, siblings))
        df = df.withColumn("top", parent)
    # Forward-fill the proof steps, since a row's ancestors are stored on or before that row.
    steps = (
        F.last(f"step{level}", ignorenulls=True).over(running_window)
        for level in range(levels)
    )
    df = df.select(*nodes_df.columns, "block", "top", F.array(*steps).alias("proof"))
    return df.withColumn("proof", F.array_compact(F.col("proof").cast(_PROOF_TYPE)))


def _compute_subtree_roots(nodes_df: DataFrame, arity: int, levels: int) -> DataFrame:
    roots_df = _build_subtree_proofs(nodes_df, arity, levels).filter(
        F.col("position") % arity**levels == 0
    )
    return checkpoint_phase(
        roots_df.select(*_BLOCK_KEY, "top").toDF("tree", "position", "digest")
    )


def _append_block_proofs(proofs_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Append each block's proof to its nodes' proofs, which are already sorted for a merge join."""
    joined_df = proofs_df.join(
        blocks_df.withColumnRenamed("proof", "above").hint("merge"), _BLOCK_KEY
    )
    return joined_df.withColumn("proof", F.concat("proof", "above")).drop(
        "block", "top", "above"
    )


def _build_block_proofs(
    roots_df: DataFrame, arity: int, tier_levels: int, height: int
) -> DataFrame:
    """Compute `proof` and `root` for block roots that are `height` levels below the highest root."""
    if height > 0:
        levels = min(height, tier_levels)
        next_tier_df = _build_block_proofs(
            _compute_subtree_roots(roots_df, arity, levels),
            arity,
            tier_levels,
            height - levels,
        )
        proofs_df = _append_block_proofs(
            _build_subtree_proofs(roots_df, arity, levels), next_tier_df
        )
    else:
        proofs_df = roots_df.withColumns(
            {"proof": F.array().cast(_PROOF_TYPE), "root": F.col("digest")}
        )
    blocks_df = proofs_df.select(
        "tree", F.col("position").alias("block"), "proof", "root"
    )
    return checkpoint_phase(blocks_df) if height > 0 else blocks_df


def _extend_proofs_to_root(
    blocks_df: DataFrame, arity: int, tier_levels: int
) -> DataFrame:
    """Extend the block proofs from their subroots through the top-level tree."""
    subroots_df = blocks_df.filter(F.col("block") == 0).select(
        F.lit("").alias("tree"),
        F.col("tree").alias("subtree"),
        F.col("root").alias("digest"),
    )
    subroots_df = checkpoint_phase(_add_positions(subroots_df, "subtree"))
    top_tree_df = _build_block_proofs(
        subroots_df.drop("subtree"),
        arity,
        tier_levels,
        _compute_tree_height(subroots_df, arity),
    )
    subroot_proofs_df = top_tree_df.join(
        subroots_df.withColumnRenamed("position", "block"), _BLOCK_KEY
    ).select(F.col("subtree").alias("tree"), F.col("proof").alias("above"), "root")
    joined_df = lookup_join(
        blocks_df.withColumnRenamed("root", "subroot"), subroot_proofs_df, ["tree"]
    )
    return joined_df.withColumn("proof", F.concat("proof", "above")).drop("above")


class MerkleManifest:
    """A Merkle manifest loaded from a folder written by `build`.

    Stores one digest per row in `leaves` and one proof per block in `blocks`; row-level proofs are
    computed on demand. `settings` is written last and serves as the completion marker.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = str(folder)
        self.settings = spark.read.parquet(join_path(folder, "settings")).first()
        self._leaves = spark.read.parquet(join_path(folder, "leaves"))
        self._blocks = spark.read.parquet(join_path(folder, "blocks"))

    @classmethod
    def build(
        cls,
        df: DataFrame,
        fields: Sequence[str],
        id_column: str = "doc_id",
        partition_column: str | None = None,
        arity: int = 2,
        folder: str | None = None,
        block_nodes: int = BLOCK_NODES,
    ) -> "MerkleManifest":
        """Hash the `fields` of every row and write the manifest to a new folder or a scratch path.

        Partitions are ordered by their values as UTF-8 strings, nulls first. Only digests are
        shuffled, and `block_nodes` limits the window partition size without affecting results.

        Every row becomes a leaf, including duplicates. Null ids sort last, and rows with the same
        id are ordered by digest. Null and empty fields hash differently, and values are never
        truncated. A single leaf is its own subroot, and a single subroot is the root. An empty
        table has no root and no proofs. Other columns are ignored, regardless of their names.
        """
        if arity < 2:
            raise ValueError("a node needs at least two children")
        spark = df.sparkSession
        folder = folder or new_scratch_path(spark)
        output_path = functools.partial(join_path, folder)
        partition = (
            _quoted_column(partition_column) if partition_column else F.lit(None)
        )
        leaves_df = df.select(
            F.coalesce(F.concat(F.lit("="), partition.cast("string")), F.lit("")).alias(
                "tree"
            ),
            _quoted_column(id_column).isNull().alias("lacks_id"),
            _quoted_column(id_column).alias("id"),
            leaf_digest(fields).alias("digest"),
            # Tie-breaker that lets a heavily duplicated row be numbered across multiple tasks.
            F.monotonically_increasing_id().alias("copy"),
        )
        leaves_df = _add_positions(
            checkpoint_phase(leaves_df), "lacks_id", "id", "digest", "copy"
        )
        leaves_df = checkpoint_phase(
            leaves_df.drop("lacks_id", "copy"), output_path("leaves")
        )

        tier_levels = next(
            levels
            for levels in itertools.count(1)
            if arity ** (levels + 1) > block_nodes
        )
        height = _compute_tree_height(leaves_df, arity)
        levels = min(height, tier_levels)
        blocks_df = _build_block_proofs(
            _compute_subtree_roots(leaves_df, arity, levels),
            arity,
            tier_levels,
            height - levels,
        )
        checkpoint_phase(
            _extend_proofs_to_root(blocks_df, arity, tier_levels), output_path("blocks")
        )
        settings = {
            "fields": [*fields],
            "id_column": id_column,
            "arity": arity,
            "levels": levels,
        }
        literals = (F.lit(value).alias(name) for name, value in settings.items())
        checkpoint_phase(
            spark.range(1, numPartitions=1).select(*literals), output_path("settings")
        )
        return cls(spark, folder)

    def root(self) -> str | None:
        """Return the root hash of the table, or None if the table is empty."""
        block = self._blocks.select("root").first()
        return block and block.root

    def proofs(self) -> DataFrame:
        """Return each leaf's `id`, `partition`, `position`, `leaf`, `proof`, `subroot` and `root`."""
        return self._with_proofs(self._leaves)

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify a table's current rows against the manifest, adding the results to `proofs`.

        `found_leaf` is the stored leaf if any row still hashes to it, otherwise the smallest digest
        among rows with the same id. `folded_root` is recomputed from `found_leaf` and the stored
        siblings, and `verified` is true if it equals the root. Deleted rows get nulls and fail
        verification.
        """
        current_df = checkpoint_phase(self._digests(df))
        digest_by_id_df = current_df.groupBy("id").agg(F.min("digest").alias("altered"))
        distinct_digests_df = current_df.select(
            "digest", F.col("digest").alias("intact")
        ).distinct()
        leaves_df = (
            lookup_join(self._leaves, distinct_digests_df, ["digest"], "left")
            .transform(lookup_join, digest_by_id_df, ["id"], "left")
            .select(
                *self._leaves.columns,
                F.coalesce("intact", "altered").alias("found_leaf"),
            )
        )
        return (
            self._with_proofs(leaves_df, "found_leaf")
            .withColumn("folded_root", compute_root_from_proof("found_leaf", "proof"))
            .withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))
        )

    def unlisted(self, df: DataFrame) -> DataFrame:
        """Return the `id` and `leaf` of new or modified rows, without deduplicating them."""
        known_digests_df = self._leaves.select("digest").distinct()
        unmatched_df = lookup_join(
            self._digests(df), known_digests_df, ["digest"], "left_anti"
        )
        return unmatched_df.select("id", F.col("digest").alias("leaf"))

    def _digests(self, df: DataFrame) -> DataFrame:
        id_col = _quoted_column(self.settings.id_column).alias("id")
        return df.select(id_col, leaf_digest(self.settings.fields).alias("digest"))

    def _with_proofs(self, leaves_df: DataFrame, *extra_columns: str) -> DataFrame:
        proofs_df = _build_subtree_proofs(
            leaves_df, self.settings.arity, self.settings.levels
        )
        partition = F.when(F.col("tree") != "", F.substr("tree", F.lit(2))).alias(
            "partition"
        )
        leaf = F.col("digest").alias("leaf")
        return _append_block_proofs(proofs_df, self._blocks).select(
            "id",
            partition,
            "position",
            leaf,
            "proof",
            "subroot",
            "root",
            *extra_columns,
        )
