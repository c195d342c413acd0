"""Byte-pair encoding and decoding of whole texts with a given tokenizer.

Texts are cut into words before every space between two other characters. A
byte-level tokenizer never merges across such a place, so a word's ids depend on
that word alone. Documents are dealt into blocks of a bounded number of bytes.
The distinct words of all blocks meet in one table, where each word is encoded a
single time; its ids go back to every block that holds the word, and a block's
documents take them up word by word, in order. So the corpus moves once,
compressed, and a frequent word costs one entry for each block instead of one
for each occurrence.

Decoding joins ids to the pieces of the vocabulary, a table as large as the
vocabulary whatever the corpus, and puts each text's bytes together.
"""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashframe.llm.text import filled

#: Bytes of text in a block; a block's distinct words are held by one task.
BLOCK_BYTES = 12 << 20


def read_tokenizer(path: str) -> str:
    """The JSON of a byte-level BPE tokenizer; others are refused."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    parts = json.loads(content)
    if parts["model"]["type"] != "BPE" or (parts["pre_tokenizer"] or {}).get("type") != "ByteLevel" or parts["normalizer"]:
        raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
    return content


def split_words(text: str) -> tuple[str, list[str]]:
    """The first word, and the others without the space that each begins with."""
    if not re.search(r"\s |\s\s", text):
        first, *others = text.split(" ")
        return first, others
    first, *others = re.split(r"(?<=\S)(?= \S)", text)
    return first, [w[1:] for w in others]


def piece_bytes(tokenizer: str) -> list[bytes]:
    """The bytes that each id stands for, in id order.

    Vocabularies write a byte as a character: printable ones as themselves, the
    others, in order, as the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    parts = json.loads(tokenizer)
    pieces = {i: bytes(byte_of[c] for c in piece) for piece, i in parts["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in parts["added_tokens"]}
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def encode(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
           block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text.

    ``tokenizer`` is what ``read_tokenizer`` returns. Null counts as the empty
    text, which has no ids. Repeated rows and repeated or null ids are encoded
    each for itself; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), filled(text_column).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    lists = 8 * math.isqrt(blocks) + 1  # parts of the word table
    packed = (
        rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
        .mapInArrow(_pack, "block bigint, packed binary").repartition(blocks, "block")
    )

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in groupby(_rows(batches), itemgetter("block")):
            for number, own in _word_lists((text for row in rows for text in _thaw(row["packed"])["text"]), lists):
                yield _record(list=number, block=block, words=_freeze(pa.table({"word": own})))

    def word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core, and each thread keeps memory
        model = Tokenizer.from_str(tokenizer)
        model.no_truncation()
        model.no_padding()
        for number, rows in groupby(_rows(batches), itemgetter("list")):
            known: dict[str, np.ndarray] = {}
            for row in rows:
                own = _thaw(row["words"])["word"].to_pylist()
                new = [w for w in own if w not in known]
                for start in range(0, len(new), 5000):
                    part = new[start:start + 5000]
                    spelt = [w[1:] if w[:1] == "\n" else f" {w}" for w in part]
                    known.update(zip(part, (np.array(x.ids, np.uint32) for x in model.encode_batch(spelt, add_special_tokens=False)), strict=True))
                found = [known[w] for w in own]
                ids = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found))
                yield _record(list=number, block=row["block"], ids=_freeze(pa.table({"ids": ids})))

    def by_position(documents: pa.Table, table: pa.Table) -> pa.Table:
        lists_of = {row["list"]: row["ids"] for row in table.to_pylist()}
        ids_of: dict[str, bytes] = {}
        for number, own in _word_lists((text for rows in documents["packed"] for text in _thaw(rows.as_py())["text"]), lists):
            ids = _thaw(lists_of.pop(number))["ids"].combine_chunks()
            content, ends = ids.values.to_numpy().astype("<u4").tobytes(), ids.offsets.to_pylist()
            ids_of.update((word, content[4 * a:4 * b]) for word, (a, b) in zip(own, pairwise(ends), strict=True))
        names, found = [], []
        for rows in documents["packed"]:
            part = _thaw(rows.as_py())
            names += part["doc_id"].to_pylist()
            for text in part["text"]:
                first, others = split_words(text.as_py())
                found.append(ids_of[f"\n{first}"] + b"".join(map(ids_of.__getitem__, others)))
        offsets = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
        values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(found))])
        return pa.table({"doc_id": pa.array(names, pa.int64()), "ids": pa.ListArray.from_arrays(pa.array(offsets), values)})

    table = (
        packed.sortWithinPartitions("block").mapInArrow(distinct_words, "list bigint, block bigint, words binary")
        .repartition("list").sortWithinPartitions("list")
        .mapInArrow(word_ids, "list bigint, block bigint, ids binary")
    )
    return packed.groupBy("block").cogroup(table.groupBy("block")).applyInArrow(by_position, "doc_id bigint, ids array<int>")


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """``tokens`` (doc_id, ids) with the decoded ``text``.

    Special tokens are kept, and bytes that aren't valid UTF-8 become U+FFFD.
    Null ids give the empty text.
    """
    pieces = piece_bytes(tokenizer)
    return tokens.select("doc_id", "ids").mapInArrow(lambda batches: _texts(batches, pieces), "doc_id bigint, ids array<int>, text string")


def digests(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Token count and SHA-256 of ids (little-endian, 32 bits each) and decoded text.

    Texts are decoded as ``decode`` does and hashed on the spot, so they never
    leave the process that made them.
    """
    pieces = piece_bytes(tokenizer)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _texts(batches, pieces):
            ids, ends = batch["ids"], batch["ids"].offsets.to_numpy()
            content = memoryview(ids.values.to_numpy().view("<u4")).cast("B")
            yield pa.record_batch([
                batch["doc_id"], pa.array(np.diff(ends).astype(np.int64)),
                pa.array([hashlib.sha256(content[4 * a:4 * b]).hexdigest() for a, b in pairwise(ends)], pa.string()),
                pa.array([hashlib.sha256(t.as_py().encode()).hexdigest() for t in batch["text"]], pa.string()),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return tokens.select("doc_id", "ids").mapInArrow(hashed, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _texts(batches: Iterator[pa.RecordBatch], pieces: list[bytes]) -> Iterator[pa.RecordBatch]:
    """(doc_id, ids, text) for (doc_id, ids), some hundred documents at a time."""
    table = pa.array(pieces, pa.large_binary())
    for batch in (whole.slice(start, 200) for whole in batches for start in range(0, len(whole), 200)):
        ids = batch["ids"]
        found = table.take(ids.flatten())
        ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1, found.offset * 8)
        content = memoryview(found.buffers()[2] or b"")
        stops = np.cumsum([0, *(n or 0 for n in ids.value_lengths().to_pylist())])
        text = [str(content[ends[a]:ends[b]], "utf-8", "replace") for a, b in pairwise(stops)]
        yield pa.record_batch([batch["doc_id"], ids, pa.array(text, pa.string())], ["doc_id", "ids", "text"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _record(**values: int | bytes) -> pa.RecordBatch:
    return pa.record_batch({k: pa.array([v], pa.binary() if isinstance(v, bytes) else pa.int64()) for k, v in values.items()})


def _word_lists(texts: Iterable[pa.Scalar], lists: int) -> Iterator[tuple[int, list[str]]]:
    """The distinct words of some texts in numbered, sorted lists.

    A word's list follows from the word alone. First words carry a line break in
    front, since they don't begin with a space.
    """
    found: set[str] = set()
    for text in texts:
        first, others = split_words(text.as_py())
        found.update(others)
        found.add(f"\n{first}")
    parts: list[list[str]] = [[] for _ in range(lists)]
    while found:
        word = found.pop()
        parts[zlib.crc32(word.encode()) % lists].append(word)
    return ((i, sorted(part)) for i, part in enumerate(parts) if part)


def _freeze(rows: pa.Table) -> bytes:
    """A table's compressed bytes."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def _thaw(frozen: bytes) -> pa.Table:
    return pa.ipc.open_stream(frozen).read_all()


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of a batch, one compressed table for each block."""
    for batch in batches:
        order = np.argsort(batch["block"].to_numpy(), kind="stable")
        blocks, starts = np.unique(batch["block"].to_numpy()[order], return_index=True)
        rows = pa.table(batch).select(["doc_id", "text"])
        for block, own in zip(blocks.tolist(), np.split(order, starts[1:]), strict=True):
            yield _record(block=block, packed=_freeze(rows.take(pa.array(own))))
