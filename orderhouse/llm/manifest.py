"""A manifest that proves which rows a dataset holds.

Each row is a leaf of a hash tree.  The rows of a group (a source, say) are
ordered by their key; every ``FANOUT`` consecutive nodes become their common
digest, level by level, until one is left, and the groups' digests give the
root in the same way.  A row's proof lists the other nodes on its way to the
root, so that anyone who has the root can check the row without the rest.

A row's rank within its group, written in digits of base ``FANOUT``, says where
it stands in the tree.  ``LEVELS`` digits are grouped away one after the other
within blocks of at most ``BLOCK`` nodes, each level nesting the one below; the
blocks' digests are the nodes of the next tree.  Unfolding a block again gives
the proofs of all its rows at once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.llm.common import stored

FANOUT_BITS = 4
FANOUT = 1 << FANOUT_BITS
LEVELS = 3
BLOCK = FANOUT**LEVELS
PATH = "array<struct<left: string, right: string>>"
# The bits below a task's number in Spark's increasing row ids.
ROW_BITS = 33


def row_digest(*columns: Column) -> Column:
    """SHA-256 of some values; each counts with its length, so that none can pass into the next.  A null is ``-``."""
    texts = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return _digest(F.concat(*parts))


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to; the true one only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: _digest(F.concat(step["left"], digest, step["right"])))


def proof_digest(proof: Column) -> Column:
    """One digest of all nodes in a proof, from the leaf up and from left to right."""
    return _digest(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""))


def _ranked(nodes: DataFrame) -> DataFrame:
    """Add each node's ``rank`` by ``key`` within its ``group`` and the group's ``count``.

    The nodes are sorted over all tasks together, so a group of any size is
    spread.  A node's rank is its place in its task's rows plus the group's
    nodes in the tasks before.
    """
    order = ["group", "key", "digest"]
    placed = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(placed.withColumn("place", F.monotonically_increasing_id()), "placed")
    placed = placed.withColumn("task", F.shiftright("place", ROW_BITS))
    runs = placed.groupBy("group", "task").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("nodes"))
    whole = Window.partitionBy("group")
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("group").alias("run_group"),
        F.col("task").alias("run_task"),
        (F.coalesce(F.sum("nodes").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("nodes").over(whole).alias("count"),
    )
    runs = stored(runs, "runs")
    ranked = placed.join(runs, F.col("group").eqNullSafe(F.col("run_group")) & (F.col("task") == F.col("run_task")))
    return ranked.select("group", "count", (F.col("place") + F.col("shift")).alias("rank"), "digest", "content")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nest the nodes of each block by their ranks' digits, one level at a time."""
    digits = [f"digit_{level}" for level in range(LEVELS)]
    place = [
        F.shiftright("rank", level * FANOUT_BITS).bitwiseAND(F.lit(FANOUT - 1)).cast("int").alias(digit)
        for level, digit in enumerate(digits)
    ]
    keys = ["group", "count", "block", *reversed(digits)]
    block = F.shiftright("rank", LEVELS * FANOUT_BITS).alias("block")
    rows = nodes.select("group", "count", block, *place, "digest", "content").repartition("group", "block")
    for level, digit in enumerate(digits):
        keys.pop()
        nested = F.sort_array(F.collect_list(F.struct(digit, "digest", "content"))).alias("content")
        joined = _digest(F.array_join(F.col("content")["digest"], ""))
        # A group with one node left has reached its top.
        digest = F.when(F.col("count") > FANOUT**level, joined).otherwise(F.col("content")[0]["digest"])
        rows = rows.groupBy(*keys).agg(nested).select(*keys, digest.alias("digest"), "content")
    return rows


def _unfolded(blocks: DataFrame) -> DataFrame:
    """The nodes of blocks with their proofs: each level adds a node's neighbours to its parent's proof."""

    def digests(nodes: Column, start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice(nodes, start, length)["digest"], "")

    rank = F.col("block")
    for level in reversed(range(LEVELS)):
        nodes, above = F.col("content"), F.col("proof")
        step = lambda i: F.array(F.struct(digests(nodes, 1, i).alias("left"), digests(nodes, i + 2, FANOUT).alias("right")))
        proof = lambda i: F.when(F.col("count") > FANOUT**level, F.concat(step(i), above)).otherwise(above)
        with_proof = F.transform(
            nodes,
            lambda node, i: F.struct(
                node[f"digit_{level}"].alias("digit"), node["digest"].alias("digest"), node["content"].alias("content"), proof(i).alias("proof")
            ),
        )
        unfolded = blocks.select("group", "count", rank.alias("rank"), "roots", F.explode(with_proof).alias("node"))
        blocks = unfolded.select(
            "group", "count", (F.col("rank") * FANOUT + F.col("node.digit")).alias("rank"), "roots", "node.digest", "node.content", "node.proof"
        )
        rank = F.col("rank")
    return blocks


class _Forest:
    """One tree for each group of nodes (``group``, ``key``, ``digest``, ``content``), kept as levels of blocks."""

    def __init__(self, nodes: DataFrame):
        nodes = _ranked(nodes)
        largest = nodes.agg(F.max("count")).first()[0] or 0
        self.levels = [stored(_blocks(nodes), "blocks")]
        while largest > BLOCK:
            largest = -(-largest // BLOCK)
            count = F.ceil(F.col("count") / BLOCK).alias("count")
            upper = self.levels[-1].select("group", count, F.col("block").alias("rank"), "digest", F.lit(None).cast("int").alias("content"))
            self.levels.append(stored(_blocks(upper), "blocks"))

    def tops(self) -> DataFrame:
        """The last digest of each group."""
        return self.levels[-1].select("group", "digest")

    def nodes(self, tops: DataFrame) -> DataFrame:
        """All nodes with their proofs, which go on with those in ``tops`` (``group``, ``roots``, ``proof``)."""
        above = tops.withColumn("rank", F.lit(0))
        for blocks in reversed(self.levels):
            above = above.select(F.col("group").alias("above_group"), F.col("rank").alias("above_rank"), "roots", "proof")
            same = F.col("group").eqNullSafe(F.col("above_group")) & (F.col("block") == F.col("above_rank"))
            above = _unfolded(blocks.join(above, same))
        return above


def dataset_manifest(docs: DataFrame, columns: Sequence[str], group: str = "source", key: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """The digest and the proof of every row, with the root of the whole dataset.

    ``columns`` are those that a row's digest covers.  Returns the columns
    ``keep`` as the struct ``kept``, then ``leaf``, ``subroot`` (of the row's
    group), ``root`` and ``proof``.  Null groups and keys come first; rows with
    the same key are ordered by their digests, so equal rows have a proof each.
    A dataset of one row has that row's digest as its root, and an empty one
    gives no rows.
    """
    kept = F.struct(*(docs[name] for name in keep)) if keep else F.lit(None).cast("int")
    leaf = row_digest(*(docs[name] for name in columns))
    leaves = stored(docs.select(docs[group].alias("group"), docs[key].alias("key"), leaf.alias("digest"), kept.alias("content")), "leaves")
    rows = _Forest(leaves)
    subroots = rows.tops().select(
        F.lit(0).alias("group"), F.col("group").alias("key"), "digest", F.struct("group", F.col("digest").alias("subroot")).alias("content")
    )
    groups = _Forest(subroots)
    root = groups.tops().select("group", F.struct(F.col("digest").alias("root")).alias("roots"), F.array().cast(PATH).alias("proof"))
    tops = groups.nodes(root).select("content.group", F.struct("content.subroot", "roots.root").alias("roots"), "proof")
    return rows.nodes(stored(tops, "tops")).select(
        F.col("content").alias("kept"), F.col("digest").alias("leaf"), "roots.subroot", "roots.root", "proof"
    )
