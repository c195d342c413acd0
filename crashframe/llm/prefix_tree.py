"""Tree of the beginnings that conversations share.

A node is a distinct sequence of first turns. Equal conversations collapse into
one weighted sequence with a digest of all ids that end there. A sequence that
begins another one is no leaf. The beginnings of the weighted sequences, added
up, give the nodes.

What is summed below a node is summed along sequences: each node belongs to the
sequence with its smallest member, so running sums over a sequence count every
node once.

Turns lie in sorted ranges (slices). A conversation in several slices gets its
running values from what its earlier slices hold, so one of any length spreads
over tasks, and so do the ids that end in one node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashframe.llm.text import filled
from crashframe.session import checkpoint_root

#: Digest of no ids.
NO_IDS = hashlib.sha256(b"").hexdigest()
#: Ids that are joined into one piece of text before they are hashed.
PIECE = 5_000


def _sliced(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` in ranges of ``order``, numbered in ``slice`` and stored."""
    return rows.repartitionByRange(*order).withColumn("slice", F.spark_partition_id()).checkpoint()


def _running(rows: DataFrame, order: list[str], values: dict[str, tuple[Callable[[Column], Column], Column]]) -> DataFrame:
    """``rows`` with each of ``values`` aggregated from a conversation's first row on.

    Only conversations in more than one slice need an offset. Slices are sorted
    ranges, so there are at most two such entries a slice, which are broadcast.
    """
    per_slice = rows.groupBy("conv", "slice").agg(*(how(value).alias(f"{name}_held") for name, (how, value) in values.items()))
    group = Window.partitionBy("conv")
    earlier = group.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.withColumn("slices", F.count(F.lit(1)).over(group)).where("slices > 1").select(
        "conv", "slice", *(how(F.col(f"{name}_held")).over(earlier).alias(f"{name}_before") for name, (how, _) in values.items()))
    here = Window.partitionBy("slice", "conv").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.select("*", *(how(value).over(here).alias(name) for name, (how, value) in values.items())).join(F.broadcast(offsets), ["conv", "slice"], "left")
    return joined.select(*rows.columns, *(_together(how, F.col(name), F.coalesce(f"{name}_before", F.lit(0))).alias(name) for name, (how, _) in values.items()))


def _together(how: Callable[[Column], Column], one: Column, two: Column) -> Column:
    return one.bitwiseXOR(two) if how is F.bit_xor else one + two


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv, node, parent, bytes): every conversation's way down the tree, the root first.

    A node's name is its depth with two 64-bit digests of all turns down to it.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv"), "turn", F.octet_length(filled("text")).cast("bigint").alias("bytes"),
        *(F.xxhash64(F.lit(i), filled("role"), filled("text")).alias(f"h{i}") for i in (1, 2)))
    order = ["turn", "h1", "h2"]
    placed = _running(_sliced(rows, "conv", *order), order, {"depth": (F.sum, F.lit(1).cast("bigint"))})
    own = [F.xxhash64("depth", f"h{i}") for i in (1, 2)]
    down = _running(placed.select("*", own[0].alias("x1"), own[1].alias("x2")), order, {"k1": (F.bit_xor, F.col("x1")), "k2": (F.bit_xor, F.col("x2"))})
    above = [F.when(F.col("depth") > 1, F.col(f"k{i}").bitwiseXOR(F.col(f"x{i}"))).otherwise(0).alias(f"k{i}") for i in (1, 2)]
    nodes = down.select("conv", F.struct("depth", "k1", "k2").alias("node"), F.struct((F.col("depth") - 1).alias("depth"), *above).alias("parent"), "bytes")
    root = F.struct(*(F.lit(0).cast("bigint").alias(c) for c in ("depth", "k1", "k2")))
    everyone = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv")).distinct()
    return nodes.unionByName(everyone.select("conv", root.alias("node"), F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"),
                                             F.lit(0).cast("bigint").alias("bytes")))


def _joined(rows: Iterator[dict]) -> Iterator[dict]:
    """Runs of up to ``PIECE`` ids with the same end, joined by commas."""
    for _, run in groupby(rows, lambda r: tuple(r["end"].values())):
        for some in batched(run, PIECE):
            yield some[0] | {"n": len(some), "ids": ",".join(str(r["first"]) for r in some)}


def _hashed(rows: Iterator[dict]) -> Iterator[dict]:
    """One weighted sequence for each end, from its joined ids in order."""
    for _, run in groupby(rows, lambda r: tuple(r["end"].values())):
        top = next(run)
        digest, n = hashlib.sha256(top["ids"].encode()), top["n"]
        for row in run:
            digest.update(f",{row['ids']}".encode())
            n += row["n"]
        yield {"end": top["end"], "first": top["first"], "weight": n, "ends_sha256": digest.hexdigest()}


def _over_rows(change: Callable[[Iterator[dict]], Iterator[dict]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``change``, from rows to rows, for the batches of a partition."""
    return lambda batches: (pa.RecordBatch.from_pylist(list(some)) for some in batched(change(r for batch in batches for r in batch.to_pylist()), 200))


def _sequences(steps: DataFrame) -> DataFrame:
    """(end, first, weight, ends_sha256): the distinct conversations.

    The ids of one end are sorted and joined by as many tasks as they fill;
    the last task of an end only hashes the joined pieces, one after the other.
    """
    end = "end struct<depth:bigint,k1:bigint,k2:bigint>, first bigint"
    ends = steps.groupBy("conv").agg(F.max("node").alias("end")).select("end", F.col("conv").alias("first"))
    pieces = ends.repartitionByRange("end", "first").sortWithinPartitions("end", "first").mapInArrow(_over_rows(_joined), f"{end}, n bigint, ids string")
    return pieces.repartition("end").sortWithinPartitions("end", "first").mapInArrow(_over_rows(_hashed), f"{end}, weight bigint, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` has conv_id, turn, role and text; ``conversations`` lists further
    conv_ids, which may be without turns. Turns are ordered by ``turn``, null
    first; those with the same number follow in a fixed order of their content,
    and repeated rows are repeated turns. Null roles and texts are empty. Rows
    without a conv_id belong to no conversation. No conversations give no rows.

    Returns conv_id (smallest member), depth, parent_conv_id, n_convs (members),
    n_children, n_leaves, saved_tokens (bytes of text that members of the subtree's
    nodes share with an earlier member) and ends_sha256 (digest of the
    comma-joined ids of the members that end here).
    """
    checkpoint_root(turns.sparkSession)
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    steps = _steps(turns, ids).checkpoint()
    sequences = _sequences(steps).checkpoint()
    ways = steps.join(sequences.withColumnRenamed("first", "conv"), "conv")
    inner = ways.where(F.col("node.depth") < F.col("end.depth")).select(F.col("node").alias("end")).distinct()
    leaves = sequences.join(inner, "end", "left_anti").select(F.col("first").alias("conv"), F.lit(1).alias("leaf"))
    ways = ways.join(leaves, "conv", "left")

    nodes = ways.groupBy("node").agg(
        F.min("conv").alias("conv"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.max("bytes").alias("bytes"), F.max("parent").alias("parent")).checkpoint()

    # A node's saving is counted along the sequence that it belongs to, from the deepest turn up.
    savings = nodes.select("conv", F.col("node.depth").alias("depth"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    along = ways.select("conv", "node", F.col("node.depth").alias("depth"), (-F.col("node.depth")).alias("up")).join(savings, ["conv", "depth"], "left")
    below = _running(_sliced(along, "conv", "up"), ["up"], {"saved_below": (F.sum, F.coalesce("saved", F.lit(0)))})

    # All that is known about a node meets in one grouping.
    facts = [
        below.select("node", F.col("saved_below").alias("saved_tokens")),
        nodes.where("parent is not null").select(F.col("parent").alias("node"), F.lit(1).alias("child")),
        sequences.select(F.col("end").alias("node"), "ends_sha256"),
    ]
    every = nodes
    for fact in facts:
        every = every.unionByName(fact, allowMissingColumns=True)
    every = every.groupBy("node").agg(
        *(F.max(c).alias(c) for c in ("conv", "n_convs", "n_leaves", "parent", "ends_sha256")), F.sum("saved_tokens").alias("saved_tokens"),
        F.count("child").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    return every.join(parents, "parent", "left").select(
        F.col("conv").alias("conv_id"), F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"))

