"""Sampling documents so that a corpus reaches given shares of sources, languages and topics.

Iterative proportional fitting ("raking") scales the words of each source,
language and topic in turn until all three match their target shares at once.
The fitted weights become the probabilities with which documents are kept. No
document is kept more than once, so a rare value limits how much of the corpus
can be kept: the largest share of all words that still meets every target is
searched for, and only that much is kept.

Topics come from k-means over hashed word counts, fitted to all documents. Only
the fitting looks at sums, one for each combination of the listed values, so
its size follows the targets and not the corpus.
"""

from __future__ import annotations

import warnings
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.llm.text import filled, unit_interval
from crashframe.session import checkpoint_root

DIMENSIONS, TOPICS = 64, 8
#: Values that the targets don't list; together they keep their share of the corpus.
OTHER = "other"
#: A target counts as met when its words are off by less than this part of it.
CLOSE = 1e-3

Targets = Mapping[str, Mapping[str, float]]
#: Half English, the rest shared by three languages; twenty sources and all topics alike.
BALANCED: Targets = {
    "source": {f"src{i}": 1 for i in range(20)},
    "lang": {"en": 3, "de": 1, "fr": 1, "es": 1},
    "topic": {str(i): 1 for i in range(TOPICS)},
}


def word_vector(text: str, dimensions: int = DIMENSIONS) -> tuple[int, np.ndarray]:
    """Number of words, and their hashed, damped counts scaled to length one."""
    counts = Counter(text.lower().split())
    vector = np.zeros(dimensions)
    if counts:
        codes = np.fromiter((zlib.crc32(w.encode()) for w in counts), np.int64, len(counts))
        weights = np.sqrt(np.fromiter(counts.values(), np.float64, len(counts)))
        vector = np.bincount(codes >> 1 & dimensions - 1, weights * (1 - 2 * (codes & 1)), dimensions)
        vector /= np.linalg.norm(vector) or 1
    return counts.total(), vector


def with_topics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", topics: int = TOPICS, seed: int = 3) -> DataFrame:
    """(doc_id, lang, source, text_hash, n_words, topic); topics are named 0, 1, ..."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_vector(t.as_py()) for t in batch["text"]]
            words = pa.array([n for n, _ in found], pa.int64())
            values = pa.array([v.astype(np.float32) for _, v in found], pa.list_(pa.float32()))
            yield pa.record_batch([*(batch[c] for c in ("doc_id", "lang", "source", "text_hash")), words, values],
                                  ["doc_id", "lang", "source", "text_hash", "n_words", "vector"])

    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"),
                       F.xxhash64(text_column).alias("text_hash"), filled(text_column).alias("text"))
    known = rows.mapInArrow(
        vectors, "doc_id bigint, lang string, source string, text_hash bigint, n_words bigint, vector array<float>").checkpoint(eager=True)
    points = known.withColumn("features", array_to_vector("vector"))
    if known.isEmpty():
        return known.drop("vector").withColumn("topic", F.lit("0"))
    model = KMeans(k=topics, seed=seed, maxIter=8, initMode="random", predictionCol="topic").fit(points)
    return model.transform(points).withColumn("topic", F.col("topic").cast("string")).drop("vector", "features")


def rake(cells: np.ndarray, targets: list[np.ndarray], share: float, sweeps: int = 2000, tolerance: float = 1e-4) -> np.ndarray:
    """Probabilities for each cell of a table of word counts.

    ``cells`` has one axis for each target and ``share`` is the part of all words
    to keep. Targets of empty slices are spread over the rest.
    """
    total, p = cells.sum() * share, np.full(cells.shape, share)
    for _ in range(sweeps):
        worst = 0.0
        for axis, target in enumerate(targets):
            others = tuple(a for a in range(cells.ndim) if a != axis)
            there = cells.sum(axis=others) > 0
            wanted = np.where(there, target, 0)
            wanted = total * wanted / (wanted.sum() or 1)
            now = (cells * p).sum(axis=others)
            factor = np.where(now > 0, wanted / np.maximum(now, 1e-300), 1)
            worst = max(worst, float(np.abs(factor[there] - 1).max(initial=0)))
            p = np.minimum(1, p * np.expand_dims(factor, others))
        if worst < tolerance:
            break
    return p


def largest_miss(cells: np.ndarray, targets: list[np.ndarray], p: np.ndarray) -> float:
    """How far the worst value is from its target, as a part of the target."""
    worst, kept = 0.0, cells * p
    for axis, target in enumerate(targets):
        others = tuple(a for a in range(cells.ndim) if a != axis)
        wanted = np.where(cells.sum(axis=others) > 0, target, 0)
        wanted = kept.sum() * wanted / (wanted.sum() or 1)
        off = np.abs(kept.sum(axis=others) - wanted)[wanted > 0] / wanted[wanted > 0]
        worst = max(worst, float(off.max(initial=0)))
    return worst


def rake_most(cells: np.ndarray, targets: list[np.ndarray], share: float, steps: int = 7) -> np.ndarray:
    """Probabilities that meet all targets and keep as much as they allow, up to ``share``.

    Any smaller share can be met too once one is, so halving finds the largest.
    Some targets can't be met by any share, such as one for a language whose
    only source has a smaller target. A warning then says how far off they are.
    """
    first = rake(cells, targets, share)
    if largest_miss(cells, targets, first) < CLOSE:
        return first
    best = rake(cells, targets, share * 2.0**-30)
    if largest_miss(cells, targets, best) >= CLOSE:
        off = largest_miss(cells, targets, first)
        warnings.warn(f"No sample meets all targets at once; the worst is off by {off:.0%}", stacklevel=2)
        return first
    best = best / best.max()  # the same mix, with as much of it as there is
    low, high = float((cells * best).sum() / cells.sum()), share
    for _ in range(steps):
        middle = (low + high) / 2
        p = rake(cells, targets, middle)
        if largest_miss(cells, targets, p) < CLOSE:
            low, best = middle, p
        else:
            high = middle
    return best


def within_reach(target: np.ndarray, present: np.ndarray, share: float) -> np.ndarray:
    """``target`` with no value above what all its words come to; the others take up the rest."""
    most, short = present / share, np.zeros(len(target), bool)
    while (target > most * 1.000001).any():
        short |= target > most
        rest = 1 - most[short].sum()
        target = np.where(short, most, target * rest / (target[~short].sum() or 1))
    return target


def soften(cells: np.ndarray, targets: list[np.ndarray], share: float, steps: int = 20) -> list[np.ndarray]:
    """Targets that keep ``share`` of all words, between ``targets`` and the present shares.

    Values too rare for their target are wanted whole; if the targets still
    contradict each other, all move towards the present shares in small steps.
    """
    present = [cells.sum(axis=tuple(a for a in range(cells.ndim) if a != axis)) / (cells.sum() or 1) for axis in range(cells.ndim)]
    for part in np.arange(steps) / steps:
        softer = [(1 - part) * within_reach(target, now, share) + part * now for target, now in zip(targets, present, strict=True)]
        if largest_miss(cells, softer, rake(cells, softer, share)) < CLOSE:
            return softer
    return present


def mix(docs: DataFrame, targets: Targets, share: float = 0.5, keep_share: bool = False, id_column: str = "doc_id", text_column: str = "text", seed: int = 11) -> DataFrame:
    """One row per document: its kind, the probability to keep it, and the draw.

    ``targets`` maps ``source``, ``lang`` and ``topic`` to the wanted share of
    words for each value. ``share`` is the part of all words to keep; where rare
    values don't suffice for that, less is kept so that the targets still hold.
    With ``keep_share`` the targets give way instead, evenly and no further than
    needed, towards the present shares. Values that aren't listed, and nulls, count as one
    value that keeps its present share. Documents without words are kept with
    the probability of their kind. The same document is always drawn alike.
    """
    kinds = with_topics(docs, id_column, text_column)
    names = {c: [*map(str, values), OTHER] for c, values in targets.items()}
    listed = kinds.select("*", *(F.when(F.col(c).isin(v[:-1]), F.col(c)).otherwise(OTHER).alias(f"{c}_kind") for c, v in names.items()))
    columns = [f"{c}_kind" for c in names]
    sums = listed.groupBy(*columns).agg(F.sum("n_words").alias("n")).collect()  # as many as combinations of targets
    cells = np.zeros([len(v) for v in names.values()])
    for row in sums:
        cells[tuple(v.index(row[k]) for k, v in zip(columns, names.values(), strict=True))] = row["n"]
    wanted = []
    for axis, c in enumerate(names):
        present = cells.sum(axis=tuple(a for a in range(cells.ndim) if a != axis)) / (cells.sum() or 1)
        own = np.array([*targets[c].values()], float) * (present[:-1] > 0)
        wanted.append(np.append(own / (own.sum() or 1) * (1 - present[-1]), present[-1]))
    fitted = rake_most(cells, soften(cells, wanted, share) if keep_share else wanted, share)
    table = [(*(v[i] for i, v in zip(at, names.values(), strict=True)), float(p)) for at, p in np.ndenumerate(fitted)]
    chances = docs.sparkSession.createDataFrame(table, ", ".join(f"{c} string" for c in columns) + ", probability double")
    return listed.join(F.broadcast(chances), columns).select(
        "doc_id", "source", "lang", "topic", "n_words", "text_hash", "probability",
        (unit_interval(seed, "doc_id", "text_hash") < F.col("probability")).alias("kept"),
    )


def sample_mix(docs: DataFrame, targets: Targets, share: float = 0.5, keep_share: bool = False) -> DataFrame:
    """The documents that ``mix`` keeps, with the columns of ``docs``."""
    kept = mix(docs, targets, share, keep_share).where("kept").select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
    same = docs["doc_id"].eqNullSafe(kept["__id"]) & (F.xxhash64(docs["text"]) == kept["__hash"])
    return docs.join(kept, same, "left_semi")
