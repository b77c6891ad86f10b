"""The prefix tree of conversations: which of them start alike, and what sharing saves.

Each distinct sequence of first turns is a node.  A conversation's turns lie side by side in
columns, so one ROLLUP over these columns groups it with all others at every depth at once.
``WIDTH`` columns hold one block of turns; longer conversations go on in further rows, whose
key is the node that the block before them ended at.  All blocks of all conversations are
thus grouped together, however long any of them is.

A node belongs to its smallest member.  What is summed over a node's subtree is first summed
over the nodes that each conversation owns, and then over the members of every node by a
second ROLLUP, so no step walks the tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from daily_events.llm.work import settled

#: Turns that lie side by side in one row.
WIDTH = 8
#: Characters of member ids that are folded into one text before they are hashed.
FOLDED = 1 << 20
#: A parent of more than this share of all branches is sent to them instead of met by key.
HOT_SHARE = 1000

_NODE = ["node_a", "node_b"]
_TURNS = [f"t{k + 1}" for k in range(WIDTH)]


def turn_keys(conversations: DataFrame) -> DataFrame:
    """conv_id, place and key of every turn of (conv_id, turn, role, text).

    Places count from 1 by turn, null first; equal turns go by role, then by the digest of
    their texts.  The key is a digest of role and text with the text's length, so texts are
    read once and never shuffled.  Null roles and texts count as empty.  Rows without a
    conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's length keeps its end and the text's start apart.
    digest = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    keyed = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.struct(digest.alias("digest"), F.length(text).alias("chars")).alias("key")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "key")
    return keyed.select("conv_id", F.row_number().over(order).alias("place"), "key")


def _step(digest: Column, depth: Column, half: int) -> Column:
    """What a turn at a depth adds to the id of its node; ids are 128 bits, in two halves."""
    return F.coalesce(F.xxhash64(F.when(digest.isNotNull(), digest), depth.cast("long"), F.lit(half)), F.lit(0))


def _node_ids() -> list[Column]:
    """Both halves of the id of the node that a block's filled columns lead to."""
    ids = []
    for half, before in enumerate(_NODE):
        node = F.col(before)
        for k, c in enumerate(_TURNS):
            step = _step(F.col(f"{c}.digest"), F.col("start") + k + 1, half)
            node = node.bitwiseXOR(F.when(F.col(c).isNotNull(), step).otherwise(0))
        ids.append(node)
    return ids


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block of turns: the node before the block, and its turns."""
    order = Window.partitionBy("conv_id").orderBy(F.col("key").isNull(), "place")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.select(
        "conv_id", "key", "place", (F.row_number().over(order) - 1).cast("long").alias("at"),
        F.count("key").over(Window.partitionBy("conv_id")).alias("length"),
    )
    node = [F.coalesce(F.bit_xor(_step(F.col("key.digest"), F.col("at") + 1, h)).over(before), F.lit(0)) for h in (0, 1)]
    ahead = [F.lead("key", k).over(order).alias(f"t{k + 1}") for k in range(WIDTH)]
    return (
        placed.select("conv_id", "at", "length", node[0].alias("node_a"), node[1].alias("node_b"), *ahead)
        .filter((F.col("at") % WIDTH == 0) & (F.col("t1").isNotNull() | (F.col("length") == 0)))
        .withColumnRenamed("at", "start")
    )


def _every_prefix(blocks: DataFrame, aggregates: str) -> DataFrame:
    """Aggregates of the members of every node: node id, parent id, depth, chars, and ``aggregates``."""
    columns = ", ".join(_TURNS)
    grouped = blocks.sparkSession.sql(
        f"SELECT start, node_a, node_b, {columns}, grouping_id() AS left_out, {aggregates}"
        f" FROM {{blocks}} GROUP BY start, node_a, node_b, ROLLUP ({columns})",
        blocks=blocks,
    )
    # A rollup to n columns leaves out the WIDTH - n last ones, each of which sets a bit.
    level = WIDTH - F.bit_count("left_out")
    filled = sum((F.col(c).isNotNull().cast("int") for c in _TURNS), F.lit(0))
    depth = F.col("start") + F.col("level")
    last, (a, b) = F.coalesce(*reversed(_TURNS)), _node_ids()
    found = grouped.withColumn("level", level).filter(
        # Shorter conversations leave columns empty; a block's start is the node before it.
        (filled == F.col("level")) & ((F.col("level") > 0) | (F.col("start") == 0))
    )
    found = found.select("*", depth.alias("depth"), last.alias("last"), a.alias("a"), b.alias("b"))
    parent = [F.col(n).bitwiseXOR(_step(F.col("last.digest"), F.col("depth"), h)) for h, n in enumerate("ab")]
    drop = ["start", "node_a", "node_b", "left_out", "level", "last", *_TURNS]
    return (
        found.withColumn("parent_a", parent[0])
        .withColumn("parent_b", parent[1])
        .withColumn("chars", F.coalesce("last.chars", F.lit(0)).cast("long"))
        .drop(*drop)
        .withColumnsRenamed({"a": "node_a", "b": "node_b"})
    )


def _hashed_members(ends: DataFrame) -> DataFrame:
    """SHA-256 of the member ids of every node of (node_a, node_b, conv_id), in ascending order.

    Sorted stretches of ids are first folded into texts, wherever a stretch lies, so that a
    node at which very many conversations end leaves only few long texts to hash in order.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first, ids, size = None, None, [], 0
        for batch in batches:
            rows = []
            for a, b, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node != (a, b) or size > FOLDED:
                    if ids:
                        rows.append((*node, first, ",".join(ids)))
                    node, first, ids, size = (a, b), conv_id, [], 0
                ids.append(str(conv_id))
                size += len(ids[-1]) + 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["node_a", "node_b", "first", "ids"])
        if ids:
            yield pa.RecordBatch.from_pydict({"node_a": [node[0]], "node_b": [node[1]], "first": [first], "ids": [",".join(ids)]})

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        names = ["node_a", "node_b", "ends_sha256"]
        for batch in batches:
            rows = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if node == (a, b):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    rows.append((*node, state.hexdigest()))
                node, state = (a, b), sha256(ids.encode())
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, state.hexdigest())], names=names)

    stretches = ends.repartitionByRange(*_NODE, "conv_id").sortWithinPartitions(*_NODE, "conv_id")
    texts = stretches.select(*_NODE, "conv_id").mapInArrow(fold, "node_a long, node_b long, first long, ids string")
    whole = texts.repartition(*_NODE).sortWithinPartitions(*_NODE, "first").select(*_NODE, "ids")
    return whole.mapInArrow(hashed, "node_a long, node_b long, ends_sha256 string")


def _with_parents(branches: DataFrame, parents: DataFrame) -> DataFrame:
    """conv_id and depth of every branch with its parent's conv_id.

    ``parents`` (parent_a, parent_b, parent_conv_id, branches) has a row for each parent.
    Those of more than one in ``HOT_SHARE`` of all branches are fewer than ``HOT_SHARE``
    and are sent to their branches, so that these needn't meet in one task.
    """
    hot = F.col("branches") * HOT_SHARE > parents.agg(F.sum("branches")).first()[0]
    found = [parents.withColumn("hot", hot).filter(h).drop("branches", "hot") for h in ("hot", "NOT hot")]
    key = ["parent_a", "parent_b"]
    marked = branches.join(F.broadcast(found[0]), key, "left")
    met = marked.filter("parent_conv_id IS NULL").drop("parent_conv_id").join(found[1], key)
    return marked.filter("parent_conv_id IS NOT NULL").unionByName(met).select("conv_id", "depth", "parent_conv_id")


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """The prefix tree of ``turns`` (conv_id, place, key), as ``turn_keys`` gives them.

    Returns one row per node, the turnless root included: conv_id (smallest member), depth,
    parent_conv_id, n_convs (members), n_children, n_leaves (childless nodes in the subtree),
    saved_tokens (characters of last turns that members beyond the first repeat, summed over
    the subtree) and ends_sha256 (of the ids of members that end here, ascending, joined by
    commas).  A row without a key names a conversation that may have no turns.  An empty
    table has no nodes.
    """
    spark = turns.sparkSession
    blocks = settled(spark, _blocks(turns), "blocks")
    members = "min(conv_id) AS conv_id, count(*) AS n_convs"

    repeated = (F.col("n_convs") - 1) * F.col("chars")
    owned = (
        _every_prefix(blocks, f"{members}, max(length) AS longest")
        .groupBy("conv_id")
        .agg(F.sum(repeated).alias("saved"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    )
    weighted = blocks.join(owned, "conv_id", "left").fillna(0, ["saved", "leaf"])
    summed = _every_prefix(weighted, f"{members}, sum(saved) AS saved, sum(leaf) AS n_leaves")
    # A conversation owns the nodes from some depth to its end.  Those above a node aren't below it.
    path = Window.partitionBy("conv_id").orderBy("depth")
    above = F.coalesce(F.sum(repeated).over(path.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    nodes = settled(
        spark,
        summed.select(
            *_NODE, "parent_a", "parent_b", "conv_id", "depth", "n_convs", "n_leaves", (F.col("saved") - above).alias("saved_tokens"),
            F.lag("conv_id").over(path).isNull().alias("branches_off"), F.lead("conv_id").over(path).isNotNull().cast("long").alias("goes_on"),
        ),
        "nodes",
    )
    branches = nodes.filter("branches_off AND depth > 0").select("parent_a", "parent_b", "conv_id", "depth")
    per_parent = branches.groupBy("parent_a", "parent_b").agg(F.count("*").alias("branches"))
    final, (a, b) = blocks.filter(F.col("start") + WIDTH >= F.col("length")), _node_ids()
    ends = _hashed_members(final.select(a.alias("node_a"), b.alias("node_b"), "conv_id"))
    known = settled(
        spark,
        nodes.join(per_parent.toDF("node_a", "node_b", "branches"), _NODE, "left").join(ends, _NODE, "left"),
        "known",
    )
    parents = known.filter("branches > 0").select(
        F.col("node_a").alias("parent_a"), F.col("node_b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"), "branches"
    )
    off = _with_parents(branches, parents)
    return known.join(off, ["conv_id", "depth"], "left").select(
        "conv_id",
        "depth",
        F.when(F.col("depth") == 0, None).otherwise(F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        (F.coalesce("branches", F.lit(0)) + F.col("goes_on")).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(sha256(b"").hexdigest())).alias("ends_sha256"),
    )
