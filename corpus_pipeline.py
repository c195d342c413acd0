"""Prepares the documents of a corpus for training, stage by stage.

Each stage takes what the one before kept, stored as Parquet, and its result is
stored in turn, so a lost executor costs at most the tasks it ran.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashframe.llm import byte_pairs, exact_dedup, mixing, quality, simhash
from crashframe.session import scratch_path


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality network finds good; all, if no label says what good is."""
    network = quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, network).where(F.col("quality_score") >= quality.GOOD).drop("quality_score")


def drop_repeated_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all documents with the same text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of nearly equal ones."""
    return simhash.keep_one_of_each(docs, words_per_shingle=3, max_distance=2)


def balance(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep half of all words, with sources, languages and topics as balanced as that allows."""
    return mixing.sample_mix(docs, mixing.BALANCED, share=0.5, keep_share=True)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return byte_pairs.encode(docs, byte_pairs.read_tokenizer(path))


STAGES = [
    ("quality", drop_poor_texts),
    ("exact dedup", drop_repeated_texts),
    ("near-duplicate removal", drop_near_copies),
    ("balanced mix", balance),
    ("token ids", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the corpus in ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
