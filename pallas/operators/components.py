"""Connected components of a graph given by its links, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pallas.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node -> root`` for every node of ``links`` (a bigint, b bigint).

    ``root`` is the smallest node that can be reached.  Each pass moves the
    larger neighbours of every node to its smallest neighbour, then the smaller
    ones, which halves long chains; it ends when every link leads straight
    to a root.  Nodes are only grouped by combinable minima, so a node with
    very many links is no burden to one task.
    """
    pair = F.struct(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = materialize(links.where("a != b").select(pair.alias("p")).select("p.*").distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outward = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        outward = materialize(outward.distinct(), "components")
        lowest = outward.groupBy("u").agg(F.min("v").alias("m"))
        inward = outward.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(inward.unionByName(lowest.withColumnRenamed("m", "v")).distinct(), "components")
