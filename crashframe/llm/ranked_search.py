"""Ranked lexical search of many queries at once.

Queries share words, and words that occur together in one query often do in
others. Words that the same queries hold form one set; pairs of sets that several
queries hold are put together, round by round, until no pair is shared. That gives
a graph in which every shared part stands once. For each document the parts are
scored once, from the single words up, and a query's score is the sum of the few
parts that are left of it.

All documents are scored in blocks; a task keeps only the best of each query.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashframe.llm.text import filled

#: Queries that are scored in one pass over the documents.
QUERIES = 500
#: Numbers held for a block of documents in one task.
CELLS = 1 << 21
#: Weight of a document's length in its score, in per cent.
LENGTH_SHARE = 25
#: Bytes that belong to no term become spaces, A to Z lower case.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """Runs of letters, digits and all characters beyond ASCII; only A to Z change case."""
    return text.encode().translate(TERM_BYTES).split()


@dataclass
class Graph:
    """How the scores of single terms add up to those of queries.

    Part i < len(sets) is the sum over ``sets[i]``, pairs of a term and how often
    a query repeats it. Each round adds parts that are the sum of two earlier
    ones. ``queries`` lists the parts of each query.
    """

    sets: list[list[tuple[int, int]]]
    rounds: list[list[tuple[int, int]]]
    queries: list[list[int]]

    @property
    def parts(self) -> int:
        return len(self.sets) + sum(map(len, self.rounds))


def share_terms(queries: list[Counter[int]]) -> Graph:
    """The graph for ``queries``, given as counts of term numbers."""
    holders: dict[tuple[int, int], list[int]] = defaultdict(list)
    for i, query in enumerate(queries):
        for term in query.items():
            holders[term].append(i)
    alike: dict[tuple[int, ...], list[tuple[int, int]]] = defaultdict(list)
    for term, own in sorted(holders.items()):
        alike[tuple(own)].append(term)
    held: list[set[int]] = [set() for _ in queries]
    for part, own in enumerate(alike):
        for i in own:
            held[i].add(part)
    graph = Graph(list(alike.values()), [], [])
    while True:
        counts = Counter(pair for own in held for pair in combinations(sorted(own), 2))
        merged: list[tuple[int, int]] = []
        free = [set(own) for own in held]  # parts that this round hasn't used yet
        for (a, b), count in sorted(counts.items(), key=lambda c: (-c[1], c[0])):
            if count < 2:
                break
            both = [i for i, own in enumerate(free) if a in own and b in own]
            if len(both) < 2:
                continue
            for i in both:
                free[i] -= {a, b}
                held[i] = held[i] - {a, b} | {graph.parts + len(merged)}
            merged.append((a, b))
        if not merged:
            graph.queries = [sorted(own) for own in held]
            return graph
        graph.rounds.append(merged)


def _add_up(rows: np.ndarray, groups: list[int]) -> np.ndarray:
    """Sums over runs of rows with the given lengths, none of them empty."""
    return np.add.reduceat(rows, np.cumsum([0, *groups[:-1]]), axis=0)


def query_scores(graph: Graph, single: np.ndarray) -> np.ndarray:
    """Scores (queries x documents) from those of single terms (terms x documents)."""
    parts = np.empty((graph.parts, single.shape[1]), np.int64)
    flat = [pair for some in graph.sets for pair in some]
    done = len(graph.sets)
    parts[:done] = _add_up(single[[t for t, _ in flat]] * np.array([[n] for _, n in flat]), [len(s) for s in graph.sets])
    for pairs in graph.rounds:
        left, right = np.array(pairs).T
        parts[done:done + len(pairs)] = parts[left] + parts[right]
        done += len(pairs)
    return _add_up(parts[[p for own in graph.queries for p in own]], [len(own) for own in graph.queries])


def _counted(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Blocks of documents with their lengths and term counts (terms x documents)."""
    size, others = max(1, CELLS // max(parts, len(numbers) + 1)), len(numbers)
    for batch in (whole.slice(at, size) for whole in batches for at in range(0, len(whole), size)):
        cells, lengths = np.zeros((len(batch), others + 1), np.int64), np.zeros(len(batch), np.int64)
        for i, text in enumerate(batch["text"]):
            words = terms(text.as_py())
            lengths[i] = len(words)
            cells[i] = np.bincount(np.fromiter(map(numbers.get, words, repeat(others)), np.int64, len(words)), minlength=others + 1)
        yield batch, lengths, cells[:, :others].T


def _search(docs: DataFrame, queries: list[tuple[int | None, list[bytes]]], most: int) -> DataFrame:
    """(item_id, doc_id, score): the ``most`` best documents of each partition for each query."""
    names = pa.array([name for name, _ in queries], pa.int64())
    numbers = {t: i for i, t in enumerate(sorted({t for _, own in queries for t in own}))}
    graph = share_terms([Counter(map(numbers.__getitem__, own)) for _, own in queries])

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, filled_docs, words = np.zeros(len(numbers), np.int64), 0, 0
        for _, lengths, counts in _counted(batches, numbers, graph.parts):
            found += (counts > 0).sum(axis=1)
            filled_docs += int((lengths > 0).sum())
            words += int(lengths.sum())
        yield pa.record_batch([pa.array([*range(-2, len(numbers))]), pa.array([filled_docs, words, *found.tolist()])], ["term", "n"])

    held = {r["term"]: r["n"] for r in docs.mapInArrow(frequencies, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    total, words = held.get(-2, 0), max(1, held.get(-1, 0))
    weights = np.array([[math.floor(1000 * math.log((2 * total + 2) / (2 * held.get(i, 0) + 1)))] for i in range(len(numbers))], np.int64)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows without an id rank first among equals, as if theirs were the smallest.
        top, ids = np.zeros((len(queries), most), np.int64), np.zeros((len(queries), most), np.int64)
        for batch, lengths, counts in _counted(batches, numbers, graph.parts):
            norm = 100 - LENGTH_SHARE + LENGTH_SHARE * lengths * total // words
            scores = query_scores(graph, weights * (1_000_000_000 * counts // (1000 * counts + 12 * norm)))
            better = (scores >= np.maximum(top[:, -1:], 1)).any(axis=0)
            own = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()[better]
            scores = np.hstack([top, scores[:, better]])
            found = np.hstack([ids, np.broadcast_to(own, (len(queries), len(own)))])
            order = np.lexsort((found, -scores), axis=1)[:, :most]
            top, ids = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)
        rows, columns = np.nonzero(top)
        own = ids[rows, columns]
        yield pa.record_batch([names.take(pa.array(rows)), pa.array(own, mask=own == np.iinfo(np.int64).min), pa.array(top[rows, columns])], ["item_id", "doc_id", "score"])

    return docs.mapInArrow(best, "item_id bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the best documents for each item's text.

    Every document is scored against every item; documents without a common term
    aren't returned. Equal scores rank by document id, null first. Null texts have
    no terms. Repeated documents each have a rank of their own, repeated items
    count once; items without terms, and empty tables, give no rows.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), filled("text").alias("text"))
    queries = ((r["item_id"], terms(r["text"])) for r in items.select(F.col("item_id").cast("bigint").alias("item_id"), filled("text").alias("text"))
               .distinct().toLocalIterator())
    found = None
    for some in batched((q for q in queries if q[1]), QUERIES):
        part = _search(rows, list(some), most)
        found = part if found is None else found.union(part)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    best_first = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    # The best of some partitions first, so that no task ranks those of all.
    place = F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*best_first))
    fewer = found.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(1000))).withColumn("place", place).where(F.col("place") <= most)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(*best_first))
    return fewer.withColumn("rank", rank).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
