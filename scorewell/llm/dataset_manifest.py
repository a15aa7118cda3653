"""A Merkle manifest of a table of texts, and the check of received rows against its root.

Every row has a digest, its leaf. Per source, the leaves in the order of their ids are the lowest level of
a tree in which every three consecutive nodes have a parent, the digest of theirs. The trees' tops, in the
order of the sources, are the leaves of one more tree, whose top is the root: one digest for the table.

The levels are stored as rows linked to a parent. To keep the climb short, a parent lies up to ``RISE``
levels above, and a row holds the siblings of each level on the way. A recursive query then climbs from
all leaves at once: it appends the siblings to the leaf's proof and folds them with the digest of the row
as it was received. Whoever knows the root can so tell every changed row from the intact ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell.llm.tables import with_places, written

#: Consecutive nodes that have one parent.
RUN = 3
#: Levels between a stored row and its parent, at most. A task hashes RUN ** RISE nodes at a time.
RISE = 7
#: Node numbers are the place of their first leaf times this, plus the number of climbs below them.
_CLIMBS = 64
#: So many stored rows above the leaves, of about 3 KB, go to every executor. More are joined by a shuffle.
MOST_SHARED_NODES = 20_000
#: What makes up a leaf, in this order, after the id.
LEAF_COLUMNS = ("source", "lang", "n_chars", "text")

_LINKS = "parent long, siblings binary, before array<string>, after array<string>, is_first boolean"

_CLIMB = """
WITH RECURSIVE climb AS (
    SELECT row_id, leaf, CAST(NULL AS string) AS subroot, parent, siblings AS proof,
           aggregate(arrays_zip(before, after), received, (d, s) -> sha2(concat(s.before, d, s.after), 256)) AS folded
    FROM {leaves}
    UNION ALL
    SELECT c.row_id, c.leaf, coalesce(c.subroot, n.subroot), n.parent, concat(c.proof, n.siblings),
           aggregate(arrays_zip(before, after), folded, (d, s) -> sha2(concat(s.before, d, s.after), 256))
    FROM climb c JOIN {nodes} n ON n.node = c.parent
)
SELECT row_id, leaf, subroot, sha2(lower(hex(proof)), 256) AS proof_sha256, folded AS folded_root
FROM climb WHERE parent IS NULL
"""


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 over the columns, each with its length in bytes before it, or a dash where it is null."""
    texts = [column.cast("string") for column in columns]
    parts = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*(F.coalesce(part, F.lit("-")) for part in parts)), 256)


def parents_of(digests: list[str]) -> list[str]:
    """The next level of a tree."""
    runs = (digests[i : i + RUN] for i in range(0, len(digests), RUN))
    return [hashlib.sha256("".join(run).encode()).hexdigest() for run in runs]


def _levels_above(nodes: int) -> int:
    """Levels between ``nodes`` nodes and the top of their tree."""
    return next(levels for levels in count() if RUN**levels >= nodes)


def _link(key: tuple, group: pd.DataFrame, rise: int) -> pd.DataFrame:
    """Link the nodes of a tree that share their parent, up to ``rise`` levels above, with that parent."""
    tree, members, block = key
    group = group.sort_values("at", ignore_index=True)
    level, nodes = group["digest"].tolist(), range(len(group))
    before, after, siblings = [[] for _ in nodes], [[] for _ in nodes], [b"" for _ in nodes]
    for height in range(min(rise, _levels_above(members))):
        for node in nodes:
            at = node // RUN**height
            first = at - at % RUN
            left, right = "".join(level[first:at]), "".join(level[at + 1 : first + RUN])
            before[node].append(left)
            after[node].append(right)
            siblings[node] += bytes.fromhex(left + right)
        level = parents_of(level)
    linked = group.assign(parent=group["node"][0] + 1, siblings=siblings, before=before, after=after)
    return linked.assign(at=block, digest=level[0], is_first=linked.index == 0)


def _linked_levels(nodes: DataFrame, rise: int) -> tuple[list[DataFrame], DataFrame]:
    """Link nodes (node, tree, members, at, digest, ...) with their ancestors up to the tops of their trees.

    ``at`` numbers the ``members`` nodes of a tree from 0. Returns the linked rows of all levels, those of
    the lowest first, and the tops as (node, tree, digest).
    """
    linked, tops = [], []
    while not linked or not nodes.isEmpty():
        fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in nodes.schema)
        blocks = nodes.groupBy("tree", "members", F.expr(f"at div {RUN**rise}"))
        rows = blocks.applyInPandas(lambda key, group: _link(key, group, rise), f"{fields}, {_LINKS}")
        rows = written(rows, "manifest")
        linked.append(rows.drop("tree", "members", "at", "digest", "is_first"))
        above = F.ceil(F.col("members") / RUN**rise).alias("members")
        parents = rows.where("is_first").select(F.col("parent").alias("node"), "tree", above, "at", "digest")
        tops.append(parents.where("members = 1").select("node", "tree", "digest"))
        nodes = parents.where("members > 1")
    return linked, reduce(DataFrame.union, tops)


def _with_longer_links(nodes: DataFrame) -> DataFrame:
    """Link every row with its parent's parent, if there is one, which halves the steps of a climb."""
    link = ["parent", "siblings", "before", "after", "subroot"]
    above = nodes.select(F.col("node").alias("_at"), F.struct(*link).alias("_next"))
    joined = {name: F.concat(name, f"_next.{name}") for name in ("siblings", "before", "after")}
    joined |= {"parent": F.col("_next.parent"), "subroot": F.coalesce("subroot", "_next.subroot")}
    longer = [F.when(F.col("_next").isNull(), F.col(name)).otherwise(joined[name]).alias(name) for name in link]
    return nodes.join(above, F.col("parent") == F.col("_at"), "left").select("node", *longer)


@contextmanager
def _recursion_over_all_rows(spark: SparkSession) -> Iterator[None]:
    """Lifts Spark's limit on the rows of a recursive query, which is meant for queries that never end."""
    setting = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def verify_rows(
    docs: DataFrame, received_col: str = "received_text", id_col: str = "doc_id", rise: int = RISE
) -> DataFrame:
    """Build the manifest of ``docs`` and check every row as it was received against its root.

    ``docs`` has the columns ``id_col`` and LEAF_COLUMNS, and in ``received_col`` the text that arrived.
    Returns per row ``id_col``, leaf, subroot (of its source), root, proof_sha256 (the digest of its
    siblings up to the root), folded_root (the root that follows from the received row) and verified.

    A null source is a source of its own, and a null text differs from an empty one. Rows with the same id
    follow each other by their leaves; repeated rows give repeated results. An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    same = [F.col(name) for name in (id_col, *LEAF_COLUMNS[:-1])]
    rows = docs.select(
        F.col(id_col).alias("row_id"),
        F.col("source").cast("string").alias("source"),
        leaf_digest(*same, F.col(LEAF_COLUMNS[-1])).alias("leaf"),
        leaf_digest(*same, F.col(received_col)).alias("received"),
    )
    in_order = ["source", "row_id", "leaf", "received"]
    leaves = with_places(written(rows.repartitionByRange(*in_order).sortWithinPartitions(*in_order), "leaves"))
    sources = leaves.groupBy("source").agg(F.min("place").alias("tree"), F.count("*").alias("members"))
    sources = written(sources, "sources")
    leaves = leaves.join(sources, leaves["source"].eqNullSafe(sources["source"])).select(
        (F.col("place") * _CLIMBS).alias("node"),
        "tree",
        "members",
        (F.col("place") - F.col("tree")).alias("at"),
        F.col("leaf").alias("digest"),
        "row_id",
        "leaf",
        "received",
    )
    (lowest, *higher), subroots = _linked_levels(leaves, rise)

    in_order = subroots.join(sources, "tree").repartitionByRange("source").sortWithinPartitions("source")
    subroots = with_places(written(in_order.select("node", "digest"), "subroots"), "at")
    one_tree = {"tree": F.lit(0).cast("long"), "members": F.lit(subroots.count()).cast("long")}
    subroots = subroots.withColumns(one_tree).withColumn("subroot", F.col("digest"))
    over_sources, roots = _linked_levels(subroots, rise)
    root = roots.first() or {"node": None, "digest": None}

    nodes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [*over_sources, *higher])
    nodes = nodes.withColumn("parent", F.nullif("parent", F.lit(root["node"])))
    nodes = written(_with_longer_links(nodes), "manifest")
    if nodes.count() <= MOST_SHARED_NODES:
        nodes = F.broadcast(nodes)
    with _recursion_over_all_rows(spark):
        climbed = written(spark.sql(_CLIMB, leaves=lowest, nodes=nodes), "climbed")
    verified = climbed.withColumn("root", F.lit(root["digest"]).cast("string"))
    return verified.select(
        F.col("row_id").alias(id_col),
        "leaf",
        "subroot",
        "root",
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
