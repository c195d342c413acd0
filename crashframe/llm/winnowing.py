"""Document fingerprints by winnowing.

Hashes of every run of ``GRAM`` words are looked at through a window of
``WINDOW`` hashes. Each window selects its smallest hash, the rightmost one if
several are equal, and keeps it with its position. Two texts that share
``GRAM + WINDOW - 1`` words in a row are sure to share a selected hash, and the
positions say where. A hash and its position travel as one number, hash first,
so the plain minimum of a window already is the right choice.

Long runs without white space, as in Chinese, code or encoded data, are cut into
words after certain characters. The cuts depend on the text around them alone, so
they stay where they are when something before them changes.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crashframe.llm.sharding import range_of, size_splitters
from crashframe.llm.text import filled

GRAM, WINDOW = 3, 4
#: Low bits of a selected number that hold the position, counted down.
POSITION_BITS = 31
LAST = (1 << POSITION_BITS) - 1
#: Ends of words: white space, and places within at least ``RUN`` other characters after a vowel, digit, sign or unspaced script.
RUN = 20
WORD_ENDS = (r"[\x20\x09-\x0D]+|(?<=[aeiouAEIOU0-9\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E\u0E00-\u0EFF\u1000-\u109F\u3040-\u30FF\u3400-\u9FFF])"
             rf"(?=[^\x20\x09-\x0D]{{{RUN}}})")
#: Bytes of text that one sorted range of documents holds on average.
RANGE_BYTES = 32 << 20


def with_fingerprint(docs: DataFrame, text: str, name: str, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``docs`` with the selected numbers of column ``text`` as ``name``.

    Words end at ``WORD_ENDS``. A text with fewer words than ``gram`` has a
    single hash over all of them; a text without words selects nothing.
    """
    words = F.filter(F.split(text, WORD_ENDS), lambda w: w != "")
    hashed = docs.withColumn("__words", F.transform(words, lambda w: F.xxhash64(w)))

    def run(_: Column, i: Column) -> Column:
        digest = F.xxhash64(*(F.get("__words", i + k) for k in range(gram)))
        return digest.bitwiseAND(F.lit(~LAST)).bitwiseOR(F.lit(LAST) - i)

    runs = hashed.withColumn("__runs", F.transform(F.slice("__words", F.lit(1), F.greatest(F.size("__words") - gram + 1, F.lit(1))), run))
    least = F.transform(
        F.slice("__runs", F.lit(1), F.greatest(F.size("__runs") - window + 1, F.lit(1))),
        lambda x, i: F.least(x, *(F.get("__runs", i + k) for k in range(1, window))),
    )
    return runs.withColumn(name, F.array_distinct(least)).drop("__words", "__runs")


def positions(selected: Column) -> Column:
    """Word positions of the selected hashes, in text order."""
    return F.transform(selected, lambda x: F.lit(LAST) - x.bitwiseAND(F.lit(LAST)))


def likeness(one: Column, two: Column) -> Column:
    """Shared hashes as a share of the larger fingerprint's; 1 if both are empty."""
    a, b = (F.array_distinct(F.transform(x, lambda v: F.shiftright(v, POSITION_BITS))) for x in (one, two))
    most = F.greatest(F.size(a), F.size(b))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / most)


def digest(selected: Column) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(F.xxhash64(selected)), 16, "0"))


def in_circle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(doc_id, text, id, part, guest): documents ready for windows in descending order of ids.

    Each ``part`` is a range of ids with a similar amount of text, sorted by
    ``guest`` and ``id`` in a task of its own. The first document of a part also
    visits the part before it as a guest, where it follows the last one; the very
    first visits the last part, so that every document has a next one.
    """
    rows = docs.select(
        F.col(id_column).cast("bigint").alias("doc_id"), filled(text_column).alias("text"), F.lit(0).cast("bigint").alias("key"),
        F.coalesce(-F.col(id_column).cast("bigint"), F.lit((1 << 63) - 1)).alias("id"),
    )
    sized = rows.select("key", "id", (F.octet_length("text") + 1).cast("bigint").alias("size"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    part = range_of(size_splitters(sized, total, int(total // range_bytes) + 1))
    heads = sized.groupBy(part.alias("part")).agg(F.min("id").alias("id")).orderBy("part").collect()  # one for each range
    visits = json.dumps([{"id": h["id"], "part": heads[i - 1]["part"]} for i, h in enumerate(heads)])
    heads_of = F.filter(F.from_json(F.lit(visits), "array<struct<id:bigint,part:int>>"), lambda h: h["id"] == F.col("id"))
    places = F.concat(F.array(F.struct(part.alias("part"), F.lit(False).alias("guest"))),
                      F.transform(heads_of, lambda h: F.struct(h["part"].alias("part"), F.lit(True).alias("guest"))))
    return rows.select("doc_id", "text", "id", F.inline(places))


def compare_with_edited(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How fingerprints react to an edit and to another document.

    The edited text has its last half (in code points, rounded down) replaced by
    as much of the beginning of the next document's text, in descending order of
    ids; the first document follows the last. ``near_edited`` and ``near_next``
    compare a document's fingerprint with the edited text's and with the next
    document's. Null text counts as empty; rows without an id come last.
    """
    order = Window.partitionBy("part").orderBy("guest", "id", F.xxhash64("text"))
    rows = with_fingerprint(in_circle(docs, id_column, text_column), "text", "selected")
    half = F.floor(F.length("text") / 2).cast("int")
    paired = rows.select(
        "doc_id", "text", "guest", "selected", F.lead("text").over(order).alias("next_text"), F.lead("selected").over(order).alias("next_selected"),
    ).where(~F.col("guest")).select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), "selected", likeness(F.col("selected"), F.col("next_selected")).alias("near_next"),
        F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)).alias("edited"),
    )
    return with_fingerprint(paired, "edited", "edited_selected").select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        digest(F.col("selected")).alias("fingerprint"), digest(F.col("edited_selected")).alias("edited_fingerprint"),
        likeness(F.col("selected"), F.col("edited_selected")).alias("near_edited"), "near_next",
    )
