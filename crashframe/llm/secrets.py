"""Scanning texts for credentials, with a random forest that removes false positives.

Candidates are all values of any length after a word like "password" and ``=`` or
``:``, passwords in addresses, and every long run of token characters. Most are
harmless: checksums, identifiers, numbers, placeholders. A random forest trained on
labelled findings tells them apart by length, changes between kinds of characters,
how much of the candidate consists of common words, the path it was found under, and
the words around it.

Candidates are found inside each row, so only they are ever turned into rows of
their own. The common words come from a count over the whole corpus.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashframe.llm.text import filled

#: Words that announce a credential.
KEY = r"(?:token|secret|passw|pwd|api[_-]?key|access|auth|credential|bearer|private)"
KEYS = f"(?i){KEY}"
#: A value assigned to such a word, up to a quote, comma or semicolon.
ASSIGNED = rf"(?<=[:=>\"'`])(?<=(?i:{KEY})[\w.\-]{{0,30}}[\"']?[:=]{{1,2}}>?[\"'`]?)[^\s\"'`,;]*[^\s\"'`,;.)\]}}]"
#: The password in ``scheme://user:password@host``.
IN_ADDRESS = r"(?<=:)(?<=://[^\s:/@]{0,64}:)[^\s/@]+(?=@)"
#: A run of token characters; ``=`` counts as padding only, so ``key=value`` splits there.
LONG_RUN = r"[A-Za-z0-9+/_.\-]{16,}={0,2}"
CANDIDATE = f"{IN_ADDRESS}|{ASSIGNED}|{LONG_RUN}"
#: Earlier words that announce the value in the next one, and what stands for them there.
ANNOUNCING = rf"{KEYS}[\w.\-]{{0,30}}[\"']?"
ANNOUNCED = "pwd"
#: Number of frequent words that make up the dictionary.
DICTIONARY = 500
#: Words before a value that speak against a credential.
DIGESTS = r"(?i)(sha|md5|commit|checksum|digest|hash|revision|uuid|etag|order|card|phone|isbn)"
TRIAL_PATHS = r"(?i)(test|example|fixture|sample|mock|docs?/|readme)"
FEATURES = [
    "length", "transitions", "distinct_share", "digit_share", "hex_only", "dictionary", "trial_path", "key_before", "digest_before", "assigned", "quoted", "in_address", "reference",
]


def candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str = "source") -> DataFrame:
    """(doc_id, path, word, part, value, before, after) for every candidate.

    ``word`` counts the text's words from 0 and ``part`` the candidates of that
    word. ``before`` holds up to three words before the candidate's word and what
    precedes it there; for a later part, the part before and what separates the two.
    """
    words = F.split(filled(text_column), r"[\x20\x09-\x0D]+")
    rows = docs.select(F.col(id_column).alias("doc_id"), filled(F.col(path_column).cast("string")).alias("path"), words.alias("words"))

    def place(word: Column, i: Column) -> Column:
        near = F.when(i > 0, F.array_join(F.slice("words", F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3))), " ")).otherwise("")
        return F.struct(i.alias("word"), near.alias("near"), word.alias("own"))

    def announce(x: Column) -> Column:
        head = F.when(x["near"].rlike(f"{ANNOUNCING} ?[:=]{{1,2}}>?$"), f"{ANNOUNCED}=").when(
            x["own"].rlike("^[:=]") & x["near"].rlike(f"{ANNOUNCING}$"), ANNOUNCED).otherwise("")
        return F.struct(x["word"].alias("word"), x["near"].alias("near"), head.alias("head"), x["own"].alias("own"))

    def cut(x: Column) -> Column:
        whole = F.concat(x["head"], x["own"])
        between = F.split(whole, CANDIDATE)
        first = F.substr(F.get(between, F.lit(0)), F.length(x["head"]) + 1)
        return F.struct(
            x["word"].alias("word"), F.regexp_extract_all(whole, F.lit(CANDIDATE), F.lit(0)).alias("values"),
            F.concat(F.array(first), F.slice(between, F.lit(2), F.size(between))).alias("between"), x["near"].alias("near"))

    def part(value: Column, i: Column) -> Column:
        earlier = F.when(i == 0, F.concat("near", F.lit(" "))).otherwise(F.get("values", i - 1))
        return F.struct(i.alias("part"), value.alias("value"), F.concat(earlier, F.get("between", i)).alias("before"), F.get("between", i + 1).alias("after"))

    def worth_a_look(word: Column, i: Column) -> Column:
        """Long, or with or after a sign that may assign a value."""
        return (F.length(word) >= 16) | word.contains("=") | word.contains(":") | F.coalesce(F.substring(F.get("words", i - 1), -1, 1).isin("=", ":", ">"), F.lit(False))

    placed = F.filter(F.transform("words", lambda w, i: F.when(worth_a_look(w, i), place(w, i))), lambda x: x.isNotNull())
    return rows.select("doc_id", "path", F.inline(F.transform(F.transform(placed, announce), cut))).select("doc_id", "path", "word", F.inline(F.transform("values", part)))


def frequent_words(docs: DataFrame, text_column: str = "text", size: int = DICTIONARY) -> list[str]:
    """The ``size`` words of four or more letters that most documents hold."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(filled(text_column)), F.lit(r"(?<![a-z])[a-z]{4,}(?![a-z])"), F.lit(0)))
    counts = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(size).collect()]


def _flag(column: str, pattern: str) -> Column:
    return F.col(column).rlike(pattern).cast("double")


def features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """``found`` (value, before, after, path) with the columns of ``FEATURES``."""
    value, size = F.col("value"), F.length("value")
    common = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "(?!)"
    changes = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"
    return found.select(
        "*", size.cast("double").alias("length"), (F.regexp_count(value, F.lit(changes)) / size).alias("transitions"),
        (F.size(F.array_distinct(F.split(value, ""))) / size).alias("distinct_share"),
        (F.regexp_count(value, F.lit("[0-9]")) / size).alias("digit_share"), _flag("value", "^[0-9a-f-]+$").alias("hex_only"),
        (1 - F.length(F.regexp_replace(F.lower(value), common, "")) / size).alias("dictionary"),
        _flag("path", TRIAL_PATHS).alias("trial_path"), _flag("before", KEYS).alias("key_before"), _flag("before", DIGESTS).alias("digest_before"),
        _flag("before", r"[=:]\s*[\"']?$").alias("assigned"), _flag("before", r"[\"']$").alias("quoted"),
        _flag("before", r"://[^/\s]*:$").alias("in_address"), _flag("value", r"^[$<{*]|\(|\[|^(\w+\.)+\w+$").alias("reference"),
    )


def fit(findings: DataFrame, dictionary: list[str], trees: int = 40, depth: int = 8, seed: int = 9) -> PipelineModel:
    """A forest trained on findings: value, before, after, path and ``label`` (1: a real secret)."""
    rows = features(findings, dictionary).withColumn("label", F.col("label").cast("double"))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def scan_secrets(docs: DataFrame, findings: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str = "source") -> DataFrame:
    """(doc_id, word, part, value, probability, is_secret) for every candidate in ``docs``.

    ``word`` and ``part`` say where: the text's word and the candidate in it, both
    from 0. Null texts and paths count as empty. A text without candidates gives no
    row, an empty table none; repeated documents give repeated rows.
    """
    dictionary = frequent_words(docs, text_column)
    model = fit(findings, dictionary)
    found = features(candidates(docs, id_column, text_column, path_column), dictionary)
    probability = vector_to_array("probability").getItem(1)
    return model.transform(found).select("doc_id", "word", "part", "value", probability.alias("probability"), (probability >= 0.5).alias("is_secret"))
