"""Token ids of a corpus in packed binary files, in ascending order of document ids.

A file is a run of blocks. Each block holds up to ``BLOCK`` numbers as offsets
from its smallest one, all packed at one width. The width is the percentile of
the offsets that gives the shortest block; offsets that don't fit, the outliers,
are listed with their places behind the packed ones.

The first blocks of a file hold token ids, the next ones the ids of its
documents, the last ones the number of tokens of each document. An index of
block starts and a trailer of fixed length follow, so that a reader can decode any
stretch of tokens from the blocks that hold it (``numbers_at``).

Spark's text writer stores the files: it takes bytes as they are, works on every
file system that Spark reaches and leaves no half-written file behind when an
executor is lost. It puts a line break after each piece, which readers skip.
"""

from __future__ import annotations

import json
import os
import re
import struct
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import ByteLevel

from crashframe.llm.text import filled
from crashframe.session import settings

#: Numbers in a block.
BLOCK = 4096
#: Shares of a block's offsets that its width may be chosen to hold.
SHARES = (0.9, 0.95, 0.99, 1.0)
#: Smallest number, how many numbers, how many outliers, width in bits.
HEAD = struct.Struct("<qHHB")
#: Place (2 bytes) and offset (8 bytes) of an outlier.
OUTLIER_BYTES = 10
#: Four decimal numbers of 20 digits: tokens, documents, documents without an id, place of the index.
TRAILER = 80
#: Bytes of text whose tokens one file holds on average.
FILE_BYTES = 32 << 20
#: Latin letters, then the punctuation that may end a word; an apostrophe may begin a word of its own.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-&(-/:-@\[-`{-~]*)")
#: Words and parts of words whose ids a task remembers, give or take a batch.
REMEMBERED = 400_000


def pack(numbers: np.ndarray) -> bytes:
    """A block with up to ``BLOCK`` 64-bit integers."""
    least = int(numbers.min())
    offsets = (numbers - np.int64(least)).view(np.uint64)
    ordered = np.sort(offsets)
    widths = {int(ordered[max(0, int(np.ceil(share * len(ordered))) - 1)]).bit_length() for share in SHARES}
    outside = {w: len(ordered) - int(np.searchsorted(ordered, np.uint64((1 << w) - 1), "right")) for w in widths}
    width = min(sorted(widths), key=lambda w: w * len(ordered) / 8 + OUTLIER_BYTES * outside[w])
    used = np.ascontiguousarray(offsets.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-width // 8)])
    bits = np.unpackbits(used, axis=1, count=width, bitorder="little")
    places = np.flatnonzero(offsets > np.uint64((1 << width) - 1))
    return b"".join([
        HEAD.pack(least, len(numbers), len(places), width), np.packbits(bits, bitorder="little").tobytes(),
        places.astype("<u2").tobytes(), offsets[places].astype("<u8").tobytes(),
    ])


def unpack(content: bytes, start: int = 0) -> np.ndarray:
    """The numbers of the block that begins at ``start``."""
    least, count, outliers, width = HEAD.unpack_from(content, start)
    start += HEAD.size
    size = (count * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(content, np.uint8, size, start), count=count * width, bitorder="little").reshape(count, width)
    used = np.zeros((count, 8), np.uint8)
    used[:, :-(-width // 8)] = np.packbits(bits, axis=1, bitorder="little")
    offsets = used.view("<u8").ravel()
    places = np.frombuffer(content, "<u2", outliers, start + size)
    offsets[places] = np.frombuffer(content, "<u8", outliers, start + size + 2 * outliers)
    return offsets.view(np.int64) + np.int64(least)


def numbers_at(content: bytes, starts: np.ndarray, first: int, stop: int) -> np.ndarray:
    """Numbers ``first`` to ``stop`` of a run of blocks; other blocks aren't read."""
    if first >= stop:
        return np.empty(0, np.int64)
    blocks = starts[first // BLOCK:(stop - 1) // BLOCK + 1]
    return np.concatenate([unpack(content, int(b)) for b in blocks])[first % BLOCK:][:stop - first]


def read_word_tokenizer(path: str) -> str:
    """The JSON of a byte-level BPE tokenizer that drops white space and case; others are refused."""
    with open(path, encoding="utf-8") as file:
        content = file.read()
    model = Tokenizer.from_str(content)
    whole = np.array(model.encode("A \nb. Été", add_special_tokens=False).ids, "<u4").tobytes()
    if json.loads(content)["model"]["type"] != "BPE" or whole != b"".join(ids_of(model, ["a", "b", ".", "été"])):
        raise ValueError(f"{path} isn't a byte-level BPE tokenizer that drops white space and case")
    return content


def word_parts(word: str) -> tuple[str, str]:
    """A plain word in lower case, and the punctuation at its end; any other word as it is.

    The tokenizer parts letters from punctuation too, so both have ids of their own.
    """
    plain = PLAIN.fullmatch(word)
    return (plain[1].lower(), plain[2]) if plain else (word, "")


def ids_of(model: Tokenizer, parts: list[str]) -> list[bytes]:
    """The ids of each word part, as bytes.

    Plain words in lower case need no cleaning and splitting, so they go straight to the merges.
    """
    plain = [p for p in parts if p.isalpha() and (p.isascii() or PLAIN.fullmatch(p))]
    spelt = ByteLevel().normalize_str("\n".join(plain)).split("Ċ")  # its character for a line break
    merges = model.model
    found = {p: array("I", [t.id for t in merges.tokenize(s)]).tobytes() for p, s in zip(plain, spelt, strict=False)}
    others = [p for p in parts if p not in found]
    found.update((p, array("I", x.ids).tobytes()) for p, x in zip(others, model.encode_batch(others, add_special_tokens=False), strict=True))
    return [found[p] for p in parts]


def _tokens(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, numbers of tokens and all tokens, for one batch of documents at a time."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    model = Tokenizer.from_str(tokenizer)
    model.no_truncation()
    model.no_padding()
    known: dict[str, bytes] = {}
    for batch in filter(len, batches):
        words = pc.ascii_split_whitespace(batch["text"])
        coded = words.flatten().dictionary_encode()
        # Words hold no white space, so one long text is the quickest way to a list of them.
        own = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), " ")[0].as_py().split(" ")
        if len(known) > REMEMBERED:
            known = {}
        new = [w for w in own if w not in known]
        # Words of small letters only are their own and only part.
        parts = [w for w in new if w.isalpha() and w.islower()]
        mixed = {w: word_parts(w) for w in new if not (w.isalpha() and w.islower())}
        parts.extend({p for pair in mixed.values() for p in pair}.difference(parts) - known.keys())
        for at in range(0, len(parts), 5000):
            some = parts[at:at + 5000]
            known.update(zip(some, ids_of(model, some), strict=True))
        known.update((w, known[a] + known[b]) for w, (a, b) in mixed.items() if a != w or b)
        found = pa.array(map(known.__getitem__, own), pa.large_binary(), size=len(own)).take(coded.indices)
        ends = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1) // 4
        ids = np.frombuffer(found.buffers()[2] or b"", "<u4", int(ends[-1])).astype(np.int64)
        stops = ends[words.offsets.to_numpy() - words.offsets[0].as_py()]
        yield batch["doc_id"], np.diff(stops) + 1, np.insert(ids, stops[1:], end_id)


def _file(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """The pieces of a file with the documents of one partition; none for no documents."""
    starts: list[int] = []
    at = 0

    def piece(numbers: np.ndarray) -> pa.RecordBatch:
        nonlocal at
        blocks = [pack(numbers[i:i + BLOCK]) for i in range(0, len(numbers), BLOCK)]
        starts.extend(at + np.cumsum([0, *map(len, blocks[:-1])]))
        return wrap(b"".join(blocks))

    def wrap(content: bytes) -> pa.RecordBatch:
        nonlocal at
        at += len(content) + 1
        return pa.record_batch([pa.array([content], pa.binary())], ["piece"])

    names, lengths, rest, tokens = [], [], np.empty(0, np.int64), 0
    for ids, counts, some in _tokens(batches, tokenizer, end_id):
        names.append(ids)
        lengths.append(counts)
        tokens += len(some)
        rest = np.concatenate([rest, some])
        full = len(rest) // BLOCK * BLOCK
        if full:
            yield piece(rest[:full])
            rest = rest[full:]
    if names:
        if len(rest):
            yield piece(rest)
        all_names = pa.chunked_array(names)
        yield piece(all_names.fill_null(0).to_numpy())
        yield piece(np.concatenate(lengths))
        index = at
        yield wrap(np.array(starts, "<u8").tobytes())
        yield wrap("".join(f"{n:020d}" for n in (tokens, len(all_names), all_names.null_count, index)).encode())


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
                 file_bytes: int = FILE_BYTES) -> None:
    """Encode every whole text and store the ids in files under the new folder ``path``.

    ``tokenizer`` is what ``read_word_tokenizer`` returns; ``end_id`` follows each
    document. Null counts as the empty text. Documents without an id come first,
    rows that share an id stand in the order of the input, and an id that many
    rows share may spread over files. Other columns are ignored. An empty table
    gives a folder without tokens.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), filled(text_column).alias("text"), F.monotonically_increasing_id().alias("row"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = rows.repartitionByRange(int(total // file_bytes) + 1, "doc_id", "row").sortWithinPartitions("doc_id", "row")
    pieces = ordered.select("doc_id", "text").mapInArrow(lambda batches: _file(batches, tokenizer, end_id), "piece binary")
    with settings(docs.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}):  # texts that a task holds at once
        pieces.select(F.col("piece").cast("string")).write.text(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, start, ids) of every document in some files."""
    for batch in batches:
        for before, whole in zip(batch["before"].to_pylist(), batch["content"], strict=True):
            content = whole.as_buffer()
            trailer = bytes(content[-TRAILER - 1:])
            tokens, docs, nameless, index = (int(trailer[i:i + 20]) for i in range(0, TRAILER, 20))
            runs = np.cumsum([0, *(-(-n // BLOCK) for n in (tokens, docs, docs))])
            starts = np.frombuffer(content, "<u8", int(runs[-1]), index)
            own, names, lengths = (starts[a:b] for a, b in pairwise(runs))
            at = 0
            for first in range(0, docs, 256):
                stop = min(docs, first + 256)
                ends = at + np.cumsum([0, *numbers_at(content, lengths, first, stop)])
                ids = numbers_at(content, own, at, int(ends[-1])).astype("<u4").tobytes()
                yield pa.record_batch([
                    pa.array(numbers_at(content, names, first, stop), pa.int64(), mask=np.arange(first, stop) < nameless),
                    pa.array(before + ends[:-1]), pa.array([ids[4 * (a - at):4 * (b - at)] for a, b in pairwise(ends)], pa.binary()),
                ], ["doc_id", "start", "ids"])
                at = int(ends[-1])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): every document in the files that ``write_tokens`` stored.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included;
    ``start`` is the number of ids in all documents before it.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(
        F.regexp_extract("path", r"part-(\d+)-[^/]*$", 1).cast("bigint").alias("file"), "content")
    tokens = F.expr(f"cast(cast(substring(content, -{TRAILER + 1}, 20) as string) as bigint)")
    # Running sums in two steps, so that no task sees all files; the result has 16 bytes for each.
    thousand = F.floor(F.col("file") / 1000)
    counts = files.select("file", thousand.alias("thousand"), tokens.alias("tokens"))
    groups = counts.groupBy("thousand").agg(F.sum("tokens").alias("held")).select(
        "thousand", (F.sum("held").over(Window.orderBy("thousand")) - F.col("held")).alias("earlier"))
    own = F.sum("tokens").over(Window.partitionBy("thousand").orderBy("file")) - F.col("tokens")
    before = counts.select("file", "thousand", own.alias("own")).join(groups, "thousand").select("file", (F.col("own") + F.col("earlier")).alias("before"))
    return files.join(F.broadcast(before), "file").select("before", "content").mapInArrow(_documents, "doc_id bigint, start bigint, ids binary")
