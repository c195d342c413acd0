"""Dealing records into shards of nearly equal size.

Records are ordered by a hash of their text, then by id. A sample, in which a
record's chance follows its size, gives the splitters that cut this order into
many ranges of similar size; ranges that turn out overfull are cut again by
splitters drawn within them. Every range is sorted in a task of its own, and
the ranges' totals turn places within a range into places in the whole order,
so the shards' borders are exact whatever the sample missed.

Equal texts lie side by side and stay in one shard, unless a group of them is
so large that keeping it whole would unbalance the shards. Texts aren't
shuffled: only hashes, ids and sizes are.
"""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashframe.llm.text import filled, unit_interval
from crashframe.session import checkpoint_root

RANGES = 1024
#: Records sampled for each range, on average.
DRAWS = 16
#: A group of equal texts up to this share of a shard is never divided.
WHOLE_GROUP = 0.02
PLACE = "array<struct<key:bigint,id:bigint>>"


def _longs(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")


def _draw(rows: DataFrame, share: float, seed: int) -> list[tuple[int, int]]:
    """Places of the records drawn, each with the chance ``size * share``."""
    drawn = rows.where(unit_interval(seed, "key", "id") < F.col("size") * share)
    return sorted((r["key"], r["id"]) for r in drawn.select("key", "id").collect())


def range_of(splitters: list[tuple[int, int]]) -> Column:
    """Number of splitters up to a record's place, by binary search."""
    bounds = F.from_json(F.lit(json.dumps([{"key": k, "id": i} for k, i in splitters])), PLACE)
    steps = F.sequence(F.lit(0), F.lit(len(splitters).bit_length()))
    place = F.struct("key", "id")

    def halve(found: Column, _: Column) -> Column:
        middle = F.floor((found["low"] + found["high"]) / 2).cast("int")
        up = (found["low"] < found["high"]) & (F.get(bounds, middle) <= place)
        return F.struct(
            F.when(up, middle + 1).otherwise(found["low"]).alias("low"),
            F.when(up | (found["low"] >= found["high"]), found["high"]).otherwise(middle).alias("high"),
        )

    start = F.struct(F.lit(0).alias("low"), F.lit(len(splitters)).alias("high"))
    return F.aggregate(steps, start, halve, lambda found: found["low"])


def _measure(rows: DataFrame, splitters: list[tuple[int, int]]) -> dict[int, tuple[int, int]]:
    """Bytes and records of each range; there are about as many as splitters."""
    totals = rows.groupBy(range_of(splitters).alias("range")).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    return {r["range"]: (r["size"], r["n"]) for r in totals.collect()}


def size_splitters(rows: DataFrame, total: int, ranges: int) -> list[tuple[int, int]]:
    """Places that cut records into about ``ranges`` ranges of similar size.

    ``rows`` has ``key``, ``id`` and ``size``, whose sum is ``total``.
    """
    if ranges < 2 or not total:
        return []
    splitters = _draw(rows, ranges * DRAWS / total, 1)[DRAWS::DRAWS]
    mean = total / ranges
    if full := [k for k, (size, _) in _measure(rows, splitters).items() if size > 2 * mean]:
        splitters = sorted({*splitters, *_draw(rows.where(range_of(splitters).isin(full)), 1 / mean, 2)})
    return splitters


def shard_by_size(docs: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every record.

    ``size`` is the text's UTF-8 bytes plus one, so null and empty texts have
    size 1 and take up a slot too. Shards are numbered from 0 and so are the
    slots within each. Repeated rows get slots of their own, null ids come
    before other ids, and an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    text = filled(text_column)
    rows = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"),
        F.coalesce(F.col(id_column).cast("bigint"), F.lit(-(1 << 63))).alias("id"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    ).checkpoint(eager=True)
    total = rows.agg(F.sum("size")).first()[0] or 1
    splitters = size_splitters(rows, total, RANGES)
    sizes = _measure(rows, splitters)
    of_range = [sizes.get(k, (0, 0)) for k in range(len(splitters) + 1)]
    bytes_before = [0, *accumulate(s for s, _ in of_range)]
    rows_before = [0, *accumulate(n for _, n in of_range)]
    order = Window.partitionBy("range").orderBy("key", "id", "size")
    placed = rows.withColumn("range", range_of(splitters)).select(
        "doc_id", "size", "text_crc32", "key",
        (F.get(_longs(bytes_before), "range") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).alias("start"),
        (F.get(_longs(rows_before), "range") + F.row_number().over(order)).alias("number"),
    ).checkpoint(eager=True)

    shard = F.size(F.filter(_longs(_cuts(placed, total, shards)), lambda cut: cut * 2 <= F.col("start") * 2 + F.col("size")))
    dealt = placed.withColumn("shard", shard)
    first = {r["shard"]: r["n"] for r in dealt.groupBy("shard").agg(F.min("number").alias("n")).collect()}
    return dealt.select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col("number") - F.get(_longs([first.get(k, 0) for k in range(shards)]), "shard")).alias("slot"),
    )


def _cuts(placed: DataFrame, total: int, shards: int) -> list[int]:
    """Offsets at which a new shard begins, moved to the edge of a small group."""
    even = [total * k // shards for k in range(1, shards)]
    end = F.col("start") + F.col("size")
    crossed = placed.where(F.exists(_longs(even), lambda cut: (F.col("start") <= cut) & (cut < end)))
    groups = (
        placed.join(F.broadcast(crossed.select("key").distinct()), "key")  # fewer rows than shards
        .groupBy("key").agg(F.min("start").alias("first"), F.max(end).alias("last")).collect()
    )
    small = [(g["first"], g["last"]) for g in groups if g["last"] - g["first"] <= WHOLE_GROUP * total / shards]
    return [next((min(g, key=lambda edge: abs(edge - cut)) for g in small if g[0] <= cut < g[1]), cut) for cut in even]
