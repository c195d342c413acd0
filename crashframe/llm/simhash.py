"""Near-duplicate groups from SimHash fingerprints.

A fingerprint is 64 bits, seen here as eight bytes in fixed positions. When two
fingerprints differ in at most ``d`` bits, at most ``d`` of their bytes differ,
so ``8 - d`` bytes are sure to match. The positions are cut into ``d + 2`` runs;
at least two runs then match entirely, and an inverted index over every pair of
runs finds each such pair of fingerprints. For every candidate pair the shared
positional bytes are tallied, pairs below the guaranteed number go, and the
differing bits of the rest are counted.

Only distinct fingerprints enter the index. A crowded entry (many fingerprints
that agree in the same bytes, as a large group of near copies makes) isn't
expanded into pairs: its fingerprints are linked exactly through the values one
bit away from them, a fixed number for each. Work therefore grows with the
number of fingerprints whatever the groups look like.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.llm.text import filled
from crashframe.operators.components import connected_components
from crashframe.session import checkpoint_root

SEED = 42
#: An index entry with more fingerprints than this is linked through one-bit neighbours.
CROWDED = 16


def simhash(text: str, words_per_shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text; 0 if it has no words.

    Words end at ASCII white space, A to Z count as lower case, and repeated
    shingles count each time. A text with fewer words is a single shingle. A
    bit is set if it is set in over half of the shingles' XXH64 hashes.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    n = max(1, len(words) - words_per_shingle + 1)
    starts = [0, *(spaces[: n - 1] + 1).tolist()]
    ends = [*spaces[len(words) - n:].tolist(), len(joined)] if n > 1 else [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)), "<u8", n)
    counts = np.zeros(64, np.int64)
    for k in range(0, n, 4096):
        block = hashes[k:k + 4096].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 words_per_shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, bits): one row per document; null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((simhash(t.as_py(), words_per_shingle) for t in batch["text"]), np.uint64, len(batch))
            yield pa.record_batch([batch["doc_id"], batch["text_hash"], pa.array(bits.view(np.int64))], ["doc_id", "text_hash", "bits"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.xxhash64(text_column).alias("text_hash"), filled(text_column).alias("text"))
    return rows.mapInArrow(hashed, "doc_id bigint, text_hash bigint, bits bigint")


def _index_keys(bits: Column, max_distance: int) -> Column:
    """One key for each pair of byte runs, named by the pair's number."""
    runs = np.array_split(np.arange(8), max_distance + 2)
    masks = [sum(255 << 8 * int(k) for run in pair for k in run) for pair in combinations(runs, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*(F.struct(F.lit(i).alias("runs"), bits.bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(signed)))


def _one_bit_keys(bits: Column, max_distance: int) -> Column:
    """Values that two fingerprints share exactly if they are near enough."""
    single = [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    if max_distance == 1:  # the same value once the differing bit is cleared
        return F.array(*(F.struct(F.lit(i).alias("bit"), bits.bitwiseAND(F.lit(~m)).alias("value")) for i, m in enumerate(single)))
    return F.array(*(F.struct(F.lit(0).alias("bit"), bits.bitwiseXOR(F.lit(m)).alias("value")) for m in [0, *single]))


def near_pairs(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """(one, two): links that join all fingerprints within ``max_distance`` bits.

    ``prints`` has distinct ``bits`` and a ``name`` for each. Two names belong
    together, directly or through others, if and only if a chain of near
    fingerprints joins them.
    """
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    index = prints.select("bits", "name", F.explode(_index_keys(F.col("bits"), max_distance)).alias("key"))
    crowded = index.groupBy("key").count().where(F.col("count") > CROWDED).select("key")
    sparse = index.join(crowded, "key", "left_anti")
    differing = F.col("bits").bitwiseXOR(F.col("other"))
    shared = sum((differing.bitwiseAND(F.lit(255 << 8 * k if k < 7 else -(1 << 56))) == 0).cast("int") for k in range(8))
    pairs = (
        sparse.join(sparse.select("key", F.col("bits").alias("other"), F.col("name").alias("two")), "key")
        .where((F.col("bits") < F.col("other")) & (shared >= 8 - max_distance) & (F.bit_count(differing) <= max_distance))
        .select(F.col("name").alias("one"), "two")
    )
    dense = index.join(crowded, "key", "left_semi").select("bits", "name").distinct()
    meeting = dense.select("name", F.explode(_one_bit_keys(F.col("bits"), max_distance)).alias("key"))
    # At most 65 fingerprints lie within one bit of a value, so these lists are short.
    stars = meeting.groupBy("key").agg(F.collect_set("name").alias("names")).where(F.size("names") > 1)
    return pairs.union(stars.select(F.array_min("names"), F.explode("names")))


def _groups(rows: DataFrame, max_distance: int) -> DataFrame:
    """(bits, name, first) for every distinct fingerprint in ``rows``.

    A fingerprint's name is its smallest document and itself, so no two share
    one even if their documents share an id. ``first`` is the smallest name that
    a chain of near fingerprints reaches. Documents without an id come last.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("text_hash").alias("hash"))
    prints = rows.groupBy("bits").agg(F.min(key).alias("key")).select(
        "bits", F.struct("key.unnamed", "key.id", "key.hash", "bits").alias("name")).checkpoint(eager=True)
    groups = connected_components(near_pairs(prints, max_distance))
    return prints.join(groups, prints["name"] == groups["node"], "left").select("bits", "name", F.coalesce("component", "name").alias("first"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest id that a chain of fingerprints within
    ``max_distance`` bits reaches, or null if no document of the chain has an id.
    Null and blank texts have fingerprint zero and are linked like any other.
    Repeated rows give repeated results, different texts with one id are grouped
    each by its own wording, and an empty table gives none.
    """
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, id_column, text_column, words_per_shingle).checkpoint(eager=True)
    named = _groups(rows, max_distance).select("bits", F.when(~F.col("first.unnamed"), F.col("first.id")).alias("component_id"))
    return rows.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with only the first document of each near-duplicate group.

    A document is told from others by its id and its text, so different texts
    that share an id, or have none, stay unless they are near copies.
    """
    checkpoint_root(docs.sparkSession)
    groups = _groups(fingerprints(docs, words_per_shingle=words_per_shingle), max_distance)
    stays = groups.where("name = first").select(F.when(~F.col("name.unnamed"), F.col("name.id")).alias("__id"), F.col("name.hash").alias("__hash"))
    same = docs["doc_id"].cast("bigint").eqNullSafe(stays["__id"]) & (F.xxhash64(docs["text"]) == stays["__hash"])
    return docs.join(stays, same, "left_semi").dropDuplicates(["doc_id", "text"])
