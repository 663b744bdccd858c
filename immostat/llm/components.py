"""Connected components of links between rows, for graphs larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immostat.llm.tables import stored


def _to_least(pairs: DataFrame, keep: str) -> DataFrame:
    """Link the neighbours of each ``node`` that pass ``keep`` to the least of its neighbours and itself."""
    least = pairs.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return pairs.join(least, "node").where(keep).select(F.col("near").alias("node"), F.col("least").alias("near"))


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns node, near; type long): node and ``component``, its least node.

    Large-star and small-star steps take turns until every component is a star around its least node
    (Kiveris et al., 2014). A step links each node's neighbours to the least one, by an aggregate and
    a join whose large keys Spark can split. Each round is written to shared storage.
    """
    stars = stored(
        links.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
        .where("node > near")
        .distinct(),
        "components",
    )
    before = None
    while True:
        # The links of a round as one number; addition without overflow, in any order.
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.select("node", F.col("near").alias("component")).unionByName(
                stars.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
            )
        before = state
        both = stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = _to_least(both, "near > node").where("node > near").distinct()
        # Here every link leads from a node to a lesser one.
        least = large.groupBy("node").agg(F.min("near").alias("least"))
        small = (
            large.join(least, "node")
            .select(F.when(F.col("near") == F.col("least"), F.col("node")).otherwise(F.col("near")).alias("node"), F.col("least").alias("near"))
            .where("node > near")
            .distinct()
        )
        stars = stored(small, "components")
