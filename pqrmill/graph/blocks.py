"""Partitioning of large graphs into connected blocks of bounded size."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.graph import NODE_KEY
from pqrmill.graph.components import contract_graph, select_leaders
from pqrmill.scaling.groups import lookup_join
from pqrmill.storage import IterationCheckpointer, materialize

# Below this block size, the cost of extra iterations outweighs the memory savings.
MIN_BLOCK_LINKS = 1_000


def partition_into_blocks(links: DataFrame, block_links: int) -> DataFrame:
    """Assign each link to a `block` of roughly `block_links` links or fewer.

    Neighbouring clusters are merged until they reach a quarter of the block size, so long stretches
    of a path stay in one block regardless of node numbering. Oversized clusters are split by salting.
    """
    block_links = max(block_links, MIN_BLOCK_LINKS)
    cluster_links = links = links.select(*NODE_KEY, "neighbour")
    clusters = links.groupBy(*NODE_KEY).count().withColumn("cluster", F.col("node"))
    checkpoint_links = IterationCheckpointer()
    checkpoint_leaders = IterationCheckpointer()
    checkpoint_clusters = IterationCheckpointer()
    for seed in itertools.count():
        sizes = clusters.groupBy("graph", "cluster").agg(F.sum("count").alias("size"))
        full_clusters = sizes.filter(4 * F.col("size") >= block_links).drop("size")
        for endpoint in ("node", "neighbour"):
            cluster_links = lookup_join(
                cluster_links,
                full_clusters.toDF("graph", endpoint),
                ["graph", endpoint],
                "left_anti",
            )
        if (cluster_links := checkpoint_links(cluster_links)).isEmpty():
            break
        leaders = checkpoint_leaders(select_leaders(cluster_links, seed))
        cluster_leaders = leaders.toDF("graph", "cluster", "leader")
        clusters = checkpoint_clusters(
            lookup_join(clusters, cluster_leaders, ["graph", "cluster"], "left").select(
                *NODE_KEY, "count", F.coalesce("leader", "cluster").alias("cluster")
            )
        )
        cluster_links = contract_graph(cluster_links, leaders)
    salt = F.pmod(F.xxhash64("neighbour"), F.ceil(F.col("size") / (2 * block_links)))
    assigned_links = lookup_join(
        links, lookup_join(clusters, sizes, ["graph", "cluster"]), NODE_KEY
    )
    block = F.xxhash64("graph", "cluster", salt).alias("block")
    return materialize(assigned_links.select(*NODE_KEY, "neighbour", block))
