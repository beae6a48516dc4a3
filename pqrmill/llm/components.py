"""Connected components of a single distributed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pqrmill.llm.scratch import checkpoint_phase
from pqrmill.scaling.groups import lookup_join
from pqrmill.storage import IterationCheckpointer


def find_smallest_reachable(links: DataFrame) -> DataFrame:
    """Return (`node`, `target`), where `target` is the smallest node in the same component.

    The smallest node of each component is omitted. Every input link must point from a `node` to a
    smaller `target`. Each iteration links the parents of a link's endpoints and repoints the node
    to the smaller parent (hooking and shortcutting), which halves the depth of every chain.
    """
    links = checkpoint_phase(links.select("node", "target").distinct())
    checkpoint = IterationCheckpointer()
    while True:
        parents = links.groupBy("node").agg(F.min("target").alias("near"))
        with_parents = lookup_join(links.select("node", "target"), parents, ["node"])
        with_parents = lookup_join(
            with_parents, parents.toDF("target", "far"), ["target"], "left"
        )
        node_parent = F.col("near")
        target_parent = F.coalesce("far", "target")
        nodes_to_update = F.array_compact(
            F.array(
                "node",
                F.when(
                    node_parent != target_parent, F.greatest(node_parent, target_parent)
                ),
            )
        )
        links = checkpoint(
            with_parents.select(
                F.explode(nodes_to_update).alias("node"),
                F.least(node_parent, target_parent).alias("target"),
                (node_parent != target_parent).alias("moved"),
            )
            .groupBy("node", "target")
            .agg(F.bool_or("moved").alias("moved"))
        )
        if links.filter("moved").isEmpty():
            return links.drop("moved")
