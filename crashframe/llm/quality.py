"""A byte-level convolutional network that scores the quality of whole texts.

The network reads UTF-8 bytes. A first layer of learned filters looks at three
bytes at a time; its mean responses over a chunk of 128 bytes go to a second
layer, and chunks overlap by half, so that they cover the document to its end.
Each second-layer filter keeps its highest response in any chunk, and these
maxima are combined into one probability. A spoilt passage therefore counts
wherever it stands in a long text.

Besides its value, each byte carries one bit: whether the four bytes from there
on also stand a few bytes earlier. Without it, no short filter could see that
words are repeated over and over.

Training takes a bounded sample of labelled texts to the driver and runs in
numpy. Scoring runs in Arrow batches within Spark's tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.llm.text import filled

WIDTH, BLOCK = 3, 64
#: Distances at which bytes are compared. Every shorter period has a multiple among them.
ECHO = range(25, 49)
#: Byte values, byte values that repeat, and padding.
SYMBOLS, PADDING = 513, 512
#: Bounds of the training sample: labelled texts, and bytes of each.
SAMPLE_TEXTS, SAMPLE_BYTES = 6000, 16_384

#: A text with at least this score is good.
GOOD = 0.7


@dataclass
class Network:
    """Weights: byte filters, chunk filters, and the final combination."""

    tables: np.ndarray  # WIDTH x SYMBOLS x filters
    offset: np.ndarray
    mix: np.ndarray  # filters x chunk filters
    mix_offset: np.ndarray
    final: np.ndarray
    final_offset: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.tables, self.offset, self.mix, self.mix_offset, self.final, self.final_offset]


def symbols(text: bytes) -> np.ndarray:
    """A text's bytes with their repeat bit, padded to at least two whole blocks."""
    size = max(2, -(-(len(text) + WIDTH - 1) // BLOCK)) * BLOCK
    out = np.full(size, PADDING, np.int32)
    values = np.frombuffer(text, np.uint8)
    out[: len(text)] = values
    if len(text) > 4:
        grams = np.ndarray(len(text) - 3, np.uint32, text, strides=(1,)).copy()  # four bytes from each place on
        echoed, same = np.zeros(len(grams), bool), np.empty(len(grams), bool)
        for lag in ECHO:
            if lag < len(grams):
                np.equal(grams[lag:], grams[:-lag], out=same[lag:])
                echoed[lag:] |= same[lag:]
        out[: len(grams)] += 256 * echoed
    return out


def _forward(net: Network, texts: list[np.ndarray]) -> tuple[np.ndarray, dict]:
    """Probabilities of the texts, and what the gradient needs."""
    ends = np.cumsum([len(t) // BLOCK for t in texts])
    s = [np.concatenate(texts)]
    h = (net.tables[0] + net.offset).take(s[0], axis=0, mode="clip")
    for k in range(1, WIDTH):
        s.append(np.roll(s[-1], -1))
        s[-1][ends * BLOCK - 1] = PADDING  # a filter doesn't reach into the next text
        h += net.tables[k].take(s[-1], axis=0, mode="clip")
    np.maximum(h, 0, out=h)
    filters = h.shape[1]
    blocks = h.reshape(-1, BLOCK * filters) @ np.tile(np.eye(filters, dtype=np.float32), (BLOCK, 1))  # sums over each block
    chunks = (blocks[:-1] + blocks[1:]) / (2 * BLOCK)
    starts = np.concatenate([[0], ends[:-1]])
    response = np.concatenate([chunks @ net.mix + net.mix_offset, np.full((1, net.mix.shape[1]), -np.inf, np.float32)])
    response[ends - 1] = -np.inf  # nor does a chunk
    best = np.maximum.reduceat(response, starts, axis=0)
    z = np.clip(best @ net.final + net.final_offset, -30, 30)
    return 1 / (1 + np.exp(-z)), {"s": s, "h": h, "chunks": chunks, "response": response, "best": best, "starts": starts, "ends": ends}


def _gradient(net: Network, seen: dict, error: np.ndarray) -> list[np.ndarray]:
    """Gradients in the order of ``weights``; only the highest chunks have any."""
    n, filters = seen["best"].shape
    at = np.stack([seen["response"][a:b].argmax(axis=0) + a for a, b in zip(seen["starts"], seen["ends"], strict=True)])
    back = error[:, None] * net.final
    mix = np.stack([seen["chunks"][at[:, f]].T @ back[:, f] for f in range(filters)], axis=1)
    to_blocks = np.zeros((len(seen["h"]) // BLOCK, net.mix.shape[0]), np.float32)
    for f in range(filters):
        step = back[:, f, None] * net.mix[:, f] / (2 * BLOCK)
        np.add.at(to_blocks, at[:, f], step)
        np.add.at(to_blocks, at[:, f] + 1, step)
    used = np.flatnonzero(np.abs(to_blocks).sum(axis=1))
    h = seen["h"].reshape(-1, BLOCK, net.mix.shape[0])[used]
    to_h = (to_blocks[used][:, None, :] * (h > 0)).reshape(-1, net.mix.shape[0])
    place = (used[:, None] * BLOCK + np.arange(BLOCK)).ravel()
    tables = np.zeros_like(net.tables)
    for k in range(WIDTH):
        s = seen["s"][k][place]
        for f in range(to_h.shape[1]):
            tables[k, :, f] = np.bincount(s, to_h[:, f], SYMBOLS)
    return [tables, to_h.sum(axis=0), mix, back.sum(axis=0), seen["best"].T @ error, error.sum(keepdims=True)]


def train(texts: list[str], labels: list[int], filters: int = 12, chunk_filters: int = 12, epochs: int = 14,
          rate: float = 0.01, seed: int = 5) -> Network:
    """A network fitted to labels 0 and 1 with Adam."""
    rng = np.random.default_rng(seed)
    shapes = [(0.3, WIDTH, SYMBOLS, filters), (0, filters), (1, filters, chunk_filters), (0, chunk_filters), (0.3, chunk_filters), (0, 1)]
    net = Network(*(np.float32(scale) * rng.normal(0, 1, shape).astype(np.float32) for scale, *shape in shapes))
    data, y = [symbols(t.encode()) for t in texts], np.array(labels, np.float32)
    first, second, step = [np.zeros_like(w) for w in net.weights()], [np.zeros_like(w) for w in net.weights()], 0
    total = epochs * -(-len(data) // 64)
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for start in range(0, len(order), 64):
            rows, step = order[start:start + 64], step + 1
            p, seen = _forward(net, [data[i] for i in rows])
            slopes = _gradient(net, seen, (p - y[rows]).astype(np.float32) / len(rows))
            for w, g, m, v in zip(net.weights(), slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (1 - step / (total + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        sample_texts: int = SAMPLE_TEXTS, sample_bytes: int = SAMPLE_BYTES) -> Network:
    """A network trained on a fixed pseudo-random sample of the labelled texts.

    ``labels`` has the id column and ``quality``. At most ``sample_texts`` texts
    of at most ``sample_bytes`` bytes are used, which bounds what the driver
    holds. Rows without a label are ignored. Without any text to learn from,
    every text gets a score of 1, so that none is rejected.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("id"), F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("id"), "id").limit(sample_texts)
    )
    text = filled(text_column)
    rows = (
        docs.select(F.col(id_column).alias("id"), text.alias("text")).where(F.octet_length("text") <= sample_bytes)
        .join(F.broadcast(chosen), "id").orderBy("id").limit(sample_texts).toPandas()  # at most sample_texts rows
    )
    net = train(list(rows["text"]), list(rows["quality"]))
    if rows.empty:
        net.final[:], net.final_offset[:] = 0, 30
    return net


def score(docs: DataFrame, net: Network, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with the extra column ``quality_score`` from 0 to 1.

    Null text counts as empty, and an empty text has a score like any other.
    """

    def probabilities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out, part, size = [], [], 0
            for text in batch:
                part.append(symbols((text.as_py() or "").encode()))
                size += len(part[-1])
                if size > 60_000:  # keeps the working set small
                    out.append(_forward(net, part)[0])
                    part, size = [], 0
            if part:
                out.append(_forward(net, part)[0])
            yield pa.array(np.concatenate(out).astype(np.float64) if out else [], pa.float64())

    return docs.withColumn("quality_score", F.arrow_udf(probabilities, "double")(F.col(text_column)))
