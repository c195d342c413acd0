"""Corpus queries: each reads its table in a folder and returns one row per text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.llm import mixing, quality
from crashframe.llm.byte_pairs import digests, encode, read_tokenizer
from crashframe.llm.exact_dedup import exact_groups
from crashframe.llm.findings import labelled_findings
from crashframe.llm.licenses import scan_licences
from crashframe.llm.pages import extract
from crashframe.llm.ranked_search import search
from crashframe.llm.secrets import scan_secrets
from crashframe.llm.sharding import shard_by_size
from crashframe.llm.simhash import near_duplicate_groups
from crashframe.llm.text import read_table
from crashframe.llm.token_files import read_tokens, read_word_tokenizer, write_tokens
from crashframe.llm.winnowing import compare_with_edited
from crashframe.session import scratch_path


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat an earlier document's text, and which one stays."""
    return exact_groups(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with nearly the same wording, grouped by three-word SimHash."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words_per_shingle=3, max_distance=2)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return digests(encode(read_table(spark, folder, "documents"), tokenizer), tokenizer)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into sixteen shards of nearly equal bytes."""
    return shard_by_size(read_table(spark, folder, "documents"), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(read_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate for a credential in every document, with the chance that it is one."""
    found = scan_secrets(read_table(spark, folder, "documents"), labelled_findings(spark))
    return found.select("doc_id", "word", "part", F.sha2("value", 256).alias("value_sha256"), F.length("value").alias("length"), "probability", "is_secret")


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edit and the next document."""
    return compare_with_edited(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = quality.score(docs, quality.fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= quality.GOOD).cast("int").alias("predicted"))


def mixed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The chance to keep each document for a balanced corpus, and the draw."""
    return mixing.mix(read_table(spark, folder, "documents"), mixing.BALANCED).drop("text_hash")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract(read_table(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as it comes back from packed token files, with a checksum of its ids."""
    path = scratch_path(spark, "token-files")
    tokenizer = read_word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    write_tokens(read_table(spark, folder, "documents"), tokenizer, path, end_id=1)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
