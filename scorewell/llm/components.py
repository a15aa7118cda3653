"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewell.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b), the nodes with a root each: (node, root), equal for connected nodes.

    Every round merges each node into that of its neighbours, or itself, which a hash puts first, and
    links the merged nodes. The order differs by round, so long chains shrink by a constant factor as
    well, and the number of rounds grows with the logarithm of the nodes. Links to oneself and repeated
    links do no harm. Without links the result is empty.
    """
    links = written(links.select("a", "b"), "links")
    found = None
    level = 0
    while found is None or not links.isEmpty():
        order = F.struct(F.xxhash64("b", F.lit(level)), F.col("b"))
        ends = links.union(links.select("b", "a")).union(links.select("a", F.col("a").alias("b")))
        ends = ends.union(links.select(F.col("b").alias("a"), "b"))
        merged = written(ends.groupBy("a").agg(F.min(order).alias("to")).select("a", "to.b"), "merged")
        left = merged.select("a", F.col("b").alias("_a"))
        right = merged.select(F.col("a").alias("b"), F.col("b").alias("_b"))
        links = written(
            links.join(left, "a")
            .join(right, "b")
            .where("_a <> _b")
            .select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b"))
            .distinct(),
            "links",
        )
        if found is None:
            found = merged.toDF("node", "root")
        else:
            later = merged.toDF("root", "_later")
            found = found.join(later, "root", "left").select("node", F.coalesce("_later", "root").alias("root"))
        level += 1
    return found
