"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

Exact duplicates are first collapsed into one *node*. Nodes that share an LSH band are candidates,
but the full list of pairs is never materialized. Instead, related nodes are packed into *blocks* of
bounded size. Each task compares a *tile*, a pair of blocks that share a band, and returns only a
spanning forest of the edges it finds.

The first pass compares each block with itself and with the few blocks that come first in most of
its bands. This resolves all small groups and connects most of each large group in linear time. The
second pass compares the remaining nodes that share a band but are still in different components.
Before it runs, an exact overlap bound filters out nodes with too many unique shingles to match,
such as pages that share only a site's boilerplate and would otherwise be compared all-pairs. Bands
that still hold many unconnected nodes are *hot*. Their blocks are not cross joined: a node is sent
only to the tiles in which an exact prefix filter on its rarest shingles finds it a candidate.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pqrmill.llm.arrays import changes, from_list_array, offsets_to_segment_ids
from pqrmill.llm.components import find_smallest_reachable
from pqrmill.llm.documents import (
    DOC_KEY,
    NULLS_LAST_ORDER,
    digest,
    add_doc_key,
    map_text_blocks,
    packed,
    make_text_udf,
    unpack_with_results,
    text_or_empty,
)
from pqrmill.llm.minhash import (
    SKETCH_TYPE,
    SimilarityConfig,
    intersection_sizes,
    prune_candidate_pairs,
    build_shingle_sets,
)
from pqrmill.llm.prefix_filter import find_candidate_pairs
from pqrmill.llm.scratch import checkpoint_phase
from pqrmill.scaling.groups import lookup_join, union_all

BLOCK_NODES = 256
# Bytes per block slot. The `places` column holds the number of slots a text occupies.
_SLOT_BYTES = 8192
# Top-ranked blocks that each block is compared with in the first pass, even without a likely
# duplicate. The second pass handles the rest.
_FIRST_PASS_PARTNERS = 4
# A band is hot if its nodes outside large components fill more than this many blocks.
_HOT_BAND_BLOCKS = 4
# Hot-band nodes are packed like one large component, under an id that no real component uses.
_HOT_GROUP_ID = NULLS_LAST_ORDER
_SHINGLE_COUNTS_SCHEMA = (
    "is_total boolean, key bigint, low bigint, high bigint, shingles bigint"
)


class _TileSolver:
    """Finds similarity edges within a tile. A node is in the left block, the right, or both."""

    def __init__(self, similarity: SimilarityConfig):
        self.similarity = similarity
        self.min_matches = similarity.min_matches()

    def _candidates(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        bands = from_list_array(tile["bands"])[1].reshape(len(tile), -1)
        block = tile["block"].to_numpy()
        component = tile["component"].to_numpy()
        left, right = (
            np.flatnonzero(block == tile[side][0].as_py()) for side in ("left", "right")
        )
        needs_comparison = np.less if np.array_equal(left, right) else np.not_equal
        rows, columns = np.nonzero(
            (bands[left, None] == bands[right]).any(axis=2)
            & needs_comparison(component[left, None], component[right])
        )
        return left[rows], right[columns]

    def _confirmed(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        row_indices, (left, right) = np.unique([left, right], return_inverse=True)
        offsets, shingles = build_shingle_sets(
            tile["text"].take(row_indices), self.similarity.shingle_words
        )
        sizes = np.diff(offsets)
        overlap = intersection_sizes(offsets, shingles, left, right)
        return 100 * overlap >= self.similarity.min_percent * (
            sizes[left] + sizes[right] - overlap
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Return an edge from each component to the smallest one it connects to in this tile."""
        signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
        pairs = prune_candidate_pairs(
            signatures.reshape(len(tile), -1), *self._candidates(tile), self.min_matches
        )
        component_ids, component_indices = np.unique(
            tile["component"], return_inverse=True
        )
        edges = component_indices[np.stack(pairs)[:, self._confirmed(tile, *pairs)]]
        roots = np.arange(len(component_ids))
        while (roots[edges[0]] != roots[edges[1]]).any():
            np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
        is_merged = component_ids[roots] != component_ids
        return pa.table(
            {
                "node": component_ids[is_merged],
                "target": component_ids[roots[is_merged]],
            }
        )


def _sketch_nodes(
    rows: DataFrame, similarity: SimilarityConfig, excluded_keys: DataFrame | None
) -> DataFrame:
    """Build a `node` per distinct text with words, with its digest, first key, size and sketch."""
    sketch_udf = make_text_udf(similarity.sketch, SKETCH_TYPE)
    text = text_or_empty()
    n_slots = F.ceil(F.octet_length(text) / _SLOT_BYTES).alias("places")
    sketched = rows.select(
        *DOC_KEY,
        digest(text).alias("digest"),
        n_slots,
        sketch_udf(text).alias("sketch")
    )
    return (
        (
            sketched
            if excluded_keys is None
            else sketched.join(excluded_keys, DOC_KEY, "left_anti")
        )
        .filter(F.col("sketch.n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min(F.struct(*DOC_KEY, "places", "sketch.*")).alias("first"))
        .select(F.monotonically_increasing_id().alias("node"), "digest", "first.*")
    )


def _find_shared_bands(nodes: DataFrame) -> DataFrame:
    """Return (`band`, `node`, `pivot`) for multi-node bands; `pivot` is the smallest node."""
    bands = nodes.select("node", F.explode("bands").alias("band"))
    pivots = (
        bands.groupBy("band")
        .agg(F.min("node").alias("pivot"), F.count("*").alias("nodes"))
        .filter(F.col("nodes") > 1)
        .drop("nodes")
    )
    return lookup_join(bands, pivots, ["band"])


def _get_candidate_nodes(
    rows: DataFrame, nodes: DataFrame, bands: DataFrame
) -> DataFrame:
    """Return the nodes that have candidates, with their text, `shared` bands and `home`.

    `home` is a locality key: the smallest pivot of the node's smallest pivot. Near duplicates
    usually share it, and the two-hop limit stops it from propagating along chains. It only affects
    how nodes are packed into blocks.
    """
    node_pivots = bands.groupBy("node").agg(
        F.min("pivot").alias("pivot"), F.collect_list("band").alias("shared")
    )
    parent_pivots = node_pivots.select(
        F.col("node").alias("pivot"), F.col("pivot").alias("home")
    )
    members = nodes.join(lookup_join(node_pivots, parent_pivots, ["pivot"]), "node")
    sketch_cols = ["n_shingles", "bands", "signature"]
    return (
        rows.join(members, DOC_KEY)
        .dropDuplicates(DOC_KEY)
        .withColumns({"text": text_or_empty(), "component": F.col("node")})
        .select("node", "component", "home", "places", "shared", *sketch_cols, "text")
    )


def _assign_blocks(
    members: DataFrame, group_cols: list[str], block_nodes: int
) -> DataFrame:
    """Add a `block` column by hashing each `group_cols` group into as many blocks as it needs."""
    block_counts = members.groupBy(*group_cols).agg(
        F.ceil(F.sum("places") / block_nodes).alias("blocks")
    )
    block = F.xxhash64(*group_cols, F.pmod(F.xxhash64("node"), "blocks"))
    assigned = lookup_join(members, block_counts, group_cols).withColumn("block", block)
    return checkpoint_phase(assigned.drop("blocks"))


def _solve_tiles(
    members: DataFrame, tiles: DataFrame, solver: _TileSolver
) -> DataFrame:
    """Return the edges in each tile. A tile covers two whole blocks unless it lists its `nodes`."""
    if "nodes" in tiles.columns:
        join_key, key_values = "node", F.col("nodes")
    else:
        join_key = "block"
        key_values = F.array_distinct(F.array("left", "right"))
    tile_keys = tiles.distinct().select(
        "left", "right", F.explode(key_values).alias(join_key)
    )
    node_data = members.select(
        "node", "block", "component", "bands", "signature", "text"
    )
    return (
        lookup_join(node_data, tile_keys, [join_key])
        .groupBy("left", "right")
        .applyInArrow(lambda tile: solver.links(tile), "node bigint, target bigint")
    )


def _select_first_pass_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with itself and with some of the blocks that come first in its bands.

    These are the few that come first in the most bands, plus any that comes first in at least a
    quarter of a single node's bands, which indicates a likely near duplicate.
    """
    bands = members.select(
        "node",
        F.size("bands").alias("n_bands"),
        F.explode("shared").alias("band"),
        F.col("block").alias("right"),
    )
    first_blocks = bands.groupBy("band").agg(F.min("right").alias("first"))
    is_likely_duplicate = 4 * F.col("count") >= F.col("n_bands")
    rank_window = Window.partitionBy("right").orderBy(F.desc("n_led"), F.desc("left"))
    return (
        lookup_join(bands, first_blocks, ["band"])
        .groupBy("first", "right", "node", "n_bands")
        .count()
        .withColumn("left", F.explode(F.array("first", "right")))
        .groupBy("left", "right")
        .agg(
            F.sum("count").alias("n_led"),
            F.bool_or(is_likely_duplicate).alias("is_likely"),
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("is_likely") | (F.col("rank") <= 1 + _FIRST_PASS_PARTNERS))
        .select("left", "right")
    )


def _find_unresolved_members(
    members: DataFrame, solved_tiles: DataFrame, components: DataFrame, block_nodes: int
) -> DataFrame:
    """Return the members of bands that span multiple components and blocks not yet compared.

    `bulk` is the component id for large components (those filling at least one block) and -1
    otherwise. A large component gets dedicated blocks, which need not be compared with each other.
    """
    members = members.join(components, "node", "left").withColumn(
        "component", F.coalesce("target", "node")
    )
    bands = members.select(
        "node", "block", "component", F.explode("shared").alias("band")
    )
    unresolved_bands = (
        bands.groupBy("band", "block")
        .agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .groupBy("band")
        .agg(
            ((F.count("*") > 1) & (F.min("low") < F.max("high"))).alias("is_open"),
            F.min("block").alias("left"),
            F.when(F.count("*") == 2, F.max("block")).alias("right"),
        )
        .filter("is_open")
        .transform(lookup_join, solved_tiles, ["left", "right"], "left_anti")
    )
    unresolved_nodes = lookup_join(
        bands, unresolved_bands, ["band"], "left_semi"
    ).groupBy("node")
    unresolved_nodes = unresolved_nodes.agg(F.collect_list("band").alias("shared"))
    members = members.drop("shared").join(unresolved_nodes, "node")
    component_sizes = components.groupBy(F.col("target").alias("component")).count()
    return lookup_join(members, component_sizes, ["component"], "left").withColumn(
        "bulk", F.when(F.col("count") >= block_nodes, F.col("component")).otherwise(-1)
    )


def _count_component_shingles(
    texts: pa.RecordBatch, shingle_words: int
) -> pa.RecordBatch:
    """Emit a distinct shingle count for each component and a -1 row for each distinct shingle.

    `low` and `high` are the minimum and maximum component ids that a row applies to.
    """
    offsets, shingles = build_shingle_sets(texts["text"], shingle_words)
    component_ids = texts["component"].to_numpy()[offsets_to_segment_ids(offsets)]
    order = np.lexsort((component_ids, shingles))
    component_ids = component_ids[order]
    shingles = shingles[order].view(np.int64)
    is_new = changes(shingles)
    components, totals = np.unique(
        component_ids[is_new | changes(component_ids)], return_counts=True
    )
    n_distinct = np.count_nonzero(is_new)
    return pa.record_batch(
        {
            "is_total": np.repeat([True, False], [len(components), n_distinct]),
            "key": np.append(components, shingles[is_new]),
            "low": np.append(components, component_ids[is_new]),
            "high": np.append(components, component_ids[np.roll(is_new, -1)]),
            "shingles": np.append(totals, np.full(n_distinct, -1)),
        }
    )


def _estimate_common_shingles(members: DataFrame, shingle_words: int) -> DataFrame:
    """Compute `n_common`, an upper bound on the shingles each `component` shares with others.

    The bound is the component's total minus the shingles unique to it. This avoids joining on
    shingles, and frequent shingles are pre-aggregated in each task before the shuffle. The count is
    exact for a component processed in one batch, as most small ones are; large components are
    spread across tasks.
    """
    partition_key = F.when(F.col("bulk") < 0, F.col("component")).otherwise(
        F.col("node")
    )
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = members.repartitionByRange(n_partitions, partition_key)
    texts = partitioned.select("component", "text").sortWithinPartitions("component")
    return (
        map_text_blocks(
            texts,
            lambda block: _count_component_shingles(block, shingle_words),
            _SHINGLE_COUNTS_SCHEMA,
        )
        .groupBy("is_total", "key")
        .agg(
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("shingles").alias("n"),
        )
        .filter(F.col("low") == F.col("high"))
        .groupBy(F.col("low").alias("component"))
        .agg(F.sum("n").alias("n_common"))
    )


def _filter_by_overlap_bound(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that could overlap another component enough to reach the threshold.

    `own` is a lower bound on a member's unshared shingles, which add to a pair's union but not to
    its intersection. `slack` is the most unshared shingles that a matching node could have.
    """
    size = F.col("n_shingles")
    max_intersection = F.least(size, "n_common")
    max_union = F.floor(100 * max_intersection / similarity.min_percent)
    return (
        lookup_join(
            members,
            _estimate_common_shingles(members, similarity.shingle_words),
            ["component"],
        )
        .withColumns({"own": size - max_intersection, "slack": max_union - size})
        .filter(F.col("slack") >= 0)
    )


def _find_hot_band_nodes(members: DataFrame, block_nodes: int) -> DataFrame:
    """Return the nodes outside large components that belong to a hot band."""
    bands = members.filter("bulk < 0").select(
        "node", "places", F.explode("shared").alias("band")
    )
    band_slots = bands.groupBy("band").agg(F.sum("places").alias("places"))
    hot_bands = band_slots.filter(F.col("places") > _HOT_BAND_BLOCKS * block_nodes)
    return (
        lookup_join(bands, hot_bands, ["band"], "left_semi").select("node").distinct()
    )


def _select_hot_band_tiles(
    hot_members: DataFrame, solved_tiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the unsolved tiles that contain candidate pairs, with the `nodes` in those pairs."""
    left = F.least("a.block", "b.block")
    right = F.greatest("a.block", "b.block")
    endpoints = F.explode(F.array("a.node", "b.node"))
    return (
        find_candidate_pairs(
            hot_members.select("node", "component", "block", "n_shingles", "text"),
            similarity,
        )
        .select(left.alias("left"), right.alias("right"), endpoints.alias("node"))
        .distinct()
        .groupBy("left", "right")
        .agg(F.collect_list("node").alias("nodes"))
        .join(solved_tiles, ["left", "right"], "left_anti")
    )


def _select_remaining_tiles(members: DataFrame) -> DataFrame:
    """Return the block pairs that share a band and satisfy the overlap bound.

    Pairs within the same large component or within the hot-band group are skipped.
    """
    blocks = (
        members.withColumn("band", F.explode("shared"))
        .groupBy("band", "block", "bulk")
        .agg(F.min("own"), F.max("slack"))
    )
    right_blocks = blocks.toDF(
        "band", "right", "other_bulk", "other_own", "other_slack"
    )
    tiles = (
        lookup_join(
            blocks.toDF("band", "left", "bulk", "own", "slack"), right_blocks, ["band"]
        )
        .filter(F.col("left") <= F.col("right"))
        .filter((F.col("bulk") < 0) | (F.col("bulk") != F.col("other_bulk")))
        .filter(
            (F.col("own") <= F.col("other_slack"))
            & (F.col("other_own") <= F.col("slack"))
        )
    )
    return tiles.select("left", "right")


def _run_second_pass(
    members: DataFrame, solved_tiles: DataFrame, solver: _TileSolver, block_nodes: int
) -> DataFrame:
    hot_nodes = checkpoint_phase(_find_hot_band_nodes(members, block_nodes))
    edges = []
    if not hot_nodes.isEmpty():
        tiles = _select_hot_band_tiles(
            members.join(hot_nodes, "node"), solved_tiles, solver.similarity
        )
        edges.append(_solve_tiles(members, checkpoint_phase(tiles), solver))
        members = members.join(
            hot_nodes.withColumn("crowd", F.lit(_HOT_GROUP_ID)), "node", "left"
        )
        members = members.withColumn("bulk", F.coalesce("crowd", "bulk"))
    members = _assign_blocks(members, ["home", "bulk"], block_nodes)
    return union_all(
        [*edges, _solve_tiles(members, _select_remaining_tiles(members), solver)]
    )


def _assign_duplicate_groups(
    rows: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
    excluded_keys: DataFrame | None = None,
) -> DataFrame:
    """Add `n_shingles` and `leader`, the group's smallest key, to keyed rows that contain words.

    Documents in `excluded_keys` contribute no edges and cannot be a group's leader.
    """
    solver = _TileSolver(similarity)
    nodes = checkpoint_phase(_sketch_nodes(rows, similarity, excluded_keys))
    members = checkpoint_phase(
        _get_candidate_nodes(rows, nodes, checkpoint_phase(_find_shared_bands(nodes)))
    )
    members = _assign_blocks(members, ["home"], block_nodes)
    tiles = checkpoint_phase(_select_first_pass_tiles(members))
    components = find_smallest_reachable(_solve_tiles(members, tiles, solver))
    unresolved = checkpoint_phase(
        _find_unresolved_members(members, tiles, components, block_nodes)
    )
    if not unresolved.isEmpty():
        unresolved = checkpoint_phase(_filter_by_overlap_bound(unresolved, similarity))
    if not unresolved.isEmpty():
        edges = _run_second_pass(unresolved, tiles, solver, block_nodes)
        components = find_smallest_reachable(components.unionByName(edges))

    labelled = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("target", "node")
    )
    leaders = labelled.groupBy("component").agg(
        F.min(F.struct(*DOC_KEY)).alias("leader")
    )
    groups = lookup_join(labelled, leaders, ["component"]).select(
        "digest", "n_shingles", "leader"
    )
    return lookup_join(
        rows.withColumn("digest", digest(text_or_empty())), groups, ["digest"], "left"
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Add `n_shingles`, `component_id` and `kept` to every document.

    Texts are tokenized on ASCII whitespace. Similar texts are connected by edges, each verified on
    the full sets of 64-bit shingle hashes. `component_id` is the smallest id in the connected
    component, and `kept` marks that document. `block_nodes` limits how much data a task holds at
    once and does not affect the result.

    A text that is null or has no words matches nothing. Rows with the same id and text are treated
    as one document and get the same result. Null ids sort last, and different texts with the same
    id are ordered by hash. Empty input returns an empty result, and existing columns with the same
    names as the output columns are overwritten.
    """
    return unpack_with_results(
        _assign_duplicate_groups(add_doc_key(docs), similarity, block_nodes),
        n_shingles=F.coalesce("n_shingles", F.lit(0)),
        component_id=F.coalesce(
            F.nullif(F.col("leader.doc_order"), F.lit(NULLS_LAST_ORDER)), "row.doc_id"
        ),
        kept=F.isnull("leader") | (F.col("leader") == F.struct(*DOC_KEY)),
    )


def _find_duplicates_by_original(
    rows: DataFrame,
    originals: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
) -> DataFrame:
    """Return the keys of rows whose original is in the same group as an earlier row's original."""
    line_hashes = F.transform(
        F.split(text_or_empty(), "\n"), lambda line: F.xxhash64(line)
    )
    hashed_originals = packed(originals).select(
        "row.doc_id", "row.text", line_hashes.alias("lines")
    )
    original_info = F.struct(F.col("row.lines").alias("lines"), "leader")
    groups = (
        _assign_duplicate_groups(add_doc_key(hashed_originals), similarity, block_nodes)
        .filter(F.isnotnull("leader") & F.isnotnull("row.doc_id"))
        .select("doc_order", original_info.alias("former"))
        .groupBy("doc_order")
        .agg(F.min("former").alias("former"))
    )
    matched = checkpoint_phase(
        lookup_join(
            rows.select(*DOC_KEY, line_hashes.alias("lines")), groups, ["doc_order"]
        )
        .filter(F.size(F.array_except("lines", "former.lines")) == 0)
        .select(*DOC_KEY, "former.leader")
    )
    first_keys = matched.groupBy("leader").agg(F.min(F.struct(*DOC_KEY)).alias("first"))
    duplicates = lookup_join(matched, first_keys, ["leader"]).filter(
        F.col("first") != F.struct(*DOC_KEY)
    )
    return checkpoint_phase(duplicates.select(*DOC_KEY))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps, unmodified and one row per document.

    After line deduplication, a near duplicate no longer resembles its source. To catch these, pass
    the documents from before that step as `originals`. Among documents whose originals form a
    group, all but the first are then dropped up front. An original matches a document if it has the
    same id and contains all of the document's lines. If several originals share an id, only one is
    checked.
    """
    rows, dropped_keys = add_doc_key(docs), []
    if originals is not None and not docs.isEmpty():
        dropped_keys.append(
            _find_duplicates_by_original(rows, originals, similarity, block_nodes)
        )
    grouped = _assign_duplicate_groups(rows, similarity, block_nodes, *dropped_keys)
    dropped_keys.append(
        grouped.filter(F.col("leader") != F.struct(*DOC_KEY)).select(*DOC_KEY)
    )
    distinct_rows = rows.repartition(*DOC_KEY).dropDuplicates(DOC_KEY)
    return unpack_with_results(
        distinct_rows.join(union_all(dropped_keys), DOC_KEY, "left_anti")
    )
