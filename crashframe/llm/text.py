"""Text expressions that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def filled(text: Column | str) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; other letters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def single_spaced(text: Column) -> Column:
    """Every run of ASCII white space as one space.

    Only runs that aren't a single space already are rewritten.
    """
    return F.regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


def unit_interval(seed: int, *columns: Column | str) -> Column:
    """A repeatable pseudo-random number in [0, 1) for a row's columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))
