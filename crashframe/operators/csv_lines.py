"""CSV report files held as raw lines: splitting and type inference.

The files' text is stored one row per line. A file's first line with text is its
header and names that file's fields, whatever their order in other files. Data
lines are split with Spark's own CSV parser (``from_csv``): quotes are removed,
short lines are padded with empty fields and surplus fields are ignored.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.functions.columns import parse_time
from crashframe.sources.tables import ACCIDENT_SCHEMA, REPORT_FILE_COLUMNS

# Candidate types in the order they are tried; the first one that every
# non-empty value fits wins, and a column with no non-empty value is string.
TYPE_ORDER = ("int", "bigint", "double", "timestamp", "boolean", "string")

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity|Inf)$|^NaN$"


def headers(lines: DataFrame) -> DataFrame:
    """(file_name, header_no, header): each file's first line with text."""
    first = F.min(F.struct("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S")).groupBy("file_name").agg(first.alias("h")).select(
        "file_name", F.col("h.line_no").alias("header_no"), F.col("h.line").alias("header"))


def header_of(lines: DataFrame) -> list[str]:
    """Column names of all files as first spelt, in the order in which they occur.

    Names that differ only in case are one column, as in Spark.
    """
    distinct = headers(lines).groupBy("header").agg(F.min("file_name").alias("file_name")).orderBy("file_name")
    names = [name for row in distinct.collect() for name in next(csv.reader([row["header"]]))]  # a row per kind of header
    first: dict[str, str] = {}
    for name in names:
        first.setdefault(name.lower(), name)
    return list(first.values())


def split_lines(lines: DataFrame, header: list[str]) -> DataFrame:
    """Data lines as (file_name, line_no, <columns as text>).

    ``header`` has the names of all files; a column that a file lacks is null.
    """
    first = headers(lines)
    width = first.agg(F.max(F.length("header") - F.length(F.replace("header", F.lit(","), F.lit(""))))).first()[0] or 0
    schema = ", ".join(f"c{i} string" for i in range(width + 1))

    def fields(line: str):
        parsed = F.from_csv(F.col(line), schema, {"mode": "PERMISSIVE"})
        return F.array(*(parsed[f"c{i}"] for i in range(width + 1)))

    data = (
        lines.where(F.col("line").rlike(r"\S")).join(first.select("file_name", "header_no", F.transform(fields("header"), F.lower).alias("names")), "file_name")
        .where("line_no > header_no").select("file_name", "line_no", "names", fields("line").alias("fields"))
    )
    place = [F.array_position("names", F.lit(name.lower())).cast("int") - 1 for name in header]
    return data.select("file_name", "line_no", *(
        F.when(at >= 0, F.coalesce(F.get("fields", at), F.lit(""))).alias(name) for at, name in zip(place, header, strict=True)))


def _fits(v, type_name: str):
    if type_name == "int":
        return v.rlike(INTEGER_TEXT) & v.try_cast("int").isNotNull()
    if type_name == "bigint":
        return v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull()
    if type_name == "double":
        return v.rlike(DECIMAL_TEXT)
    if type_name == "timestamp":
        return parse_time(v).isNotNull()
    if type_name == "boolean":
        return F.lower(v).isin("true", "false")
    return F.lit(True)


def infer_types(split: DataFrame, header: list[str]) -> DataFrame:
    """(position, column_name, inferred_type) from all values, in one scan.

    Each value sets the bit of the first type it fits, and a column's bits tell
    which types its values have.
    """
    schema = "position int, column_name string, inferred_type string"
    if not header:
        return split.sparkSession.createDataFrame([], schema)
    bits = []
    for i, name in enumerate(header):
        v = F.col(f"`{name}`")
        bit = F.lit(1 << len(TYPE_ORDER) - 1)
        for k in reversed(range(len(TYPE_ORDER) - 1)):
            bit = F.when(_fits(v, TYPE_ORDER[k]), 1 << k).otherwise(bit)
        bits.append(F.bit_or(F.when(v != "", bit)).alias(f"b{i}"))
    found = split.agg(*bits).first()
    rows = [(i + 1, name, _common_type(found[i] or 0)) for i, name in enumerate(header)]
    return split.sparkSession.createDataFrame(rows, schema)


def _common_type(bits: int) -> str:
    """The type of a column whose values have the types in ``bits``."""
    if 0 < bits < 8:  # only numbers: the widest
        return TYPE_ORDER[bits.bit_length() - 1]
    return TYPE_ORDER[bits.bit_length() - 1] if bits.bit_count() == 1 else "string"


def accident_rows(split: DataFrame, *keep: str) -> DataFrame:
    """Split report lines with the columns and types of the accidents table, after those in ``keep``.

    Column names match whatever their case. Empty fields and missing columns
    are null. Severity text that isn't a number counts as an unknown severity.
    """
    known = {old.lower(): new for old, new in REPORT_FILE_COLUMNS.items()}
    source = {known.get(c.lower(), c.lower()): c for c in split.columns if c not in ("file_name", "line_no")}
    out = []
    for field in ACCIDENT_SCHEMA.fields:
        text = F.col(f"`{source[field.name]}`") if field.name in source else F.lit(None).cast("string")
        text = F.when(text != "", text)
        value = text if field.dataType.simpleString() == "string" else text.try_cast(field.dataType)
        if field.name == "severity":
            number = text.try_cast("double")
            value = F.when(text.isNotNull(), F.coalesce(F.when(number == F.floor(number), number.try_cast("int")), F.lit(0)))
        out.append(value.alias(field.name))
    return split.select(*keep, *out)


def typed_rows(split: DataFrame, types: dict[str, str]) -> DataFrame:
    """Split rows with each column converted to its inferred type; empty is null."""
    cols = []
    for name, t in types.items():
        v = F.col(f"`{name}`")
        v = F.when(v != "", v)
        if t == "timestamp":
            cols.append(parse_time(v).alias(name))
        elif t == "boolean":
            cols.append((F.lower(v) == "true").alias(name))
        elif t == "string":
            cols.append(v.alias(name))
        else:
            cols.append(v.try_cast(t).alias(name))
    return split.select("file_name", "line_no", *cols)
