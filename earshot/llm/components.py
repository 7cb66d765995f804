"""Connected components of a large graph, as repeated joins over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.sources.storage import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Maps every node of ``edges`` (``a``, ``b``: long) to the lowest node it is connected to.

    Each round first links a node's higher neighbours to its lowest one, then does the same
    with the lower neighbours, until only stars are left; the number of rounds grows with
    the logarithm of the longest path.  Returns ``node`` and ``root`` for all nodes but the
    roots themselves.  Loops and repeated edges make no difference.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links = links.where("node != root").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        links = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = links.distinct()
        lowest = links.groupBy("node").agg(F.min("root").alias("low"))
        links = (
            links.join(lowest, "node")
            .where("root != low")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .union(lowest)
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == state:
            return links
        state = now
