"""Cleaning and enrichment of raw accident reports.

Each step is a lazy ``DataFrame -> DataFrame`` operator; only median
imputation runs actions (to find the medians), and those are a few small
aggregate passes over the numeric columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.functions.columns import (
    col_of,
    is_unparsable_time,
    normalize,
    parse_time,
    severity_label,
    time_period,
)
from crashframe.operators.quantiles import column_quantiles

TIME_COLUMNS = ("start_time", "end_time")
REQUIRED_COLUMNS = ("start_time", "state", "city", "severity")
TEXT_COLUMNS = (
    "state", "city", "county", "weather_condition",
    "sunrise_sunset", "civil_twilight", "nautical_twilight",
)
IMPUTABLE_TYPES = ("double", "int", "float")
DERIVED_COLUMNS = ("Year", "Month", "Hour", "DayOfWeek", "Time_Period", "Severity_Category")


class UnparsableTimeError(ValueError):
    """Raised in strict mode when time text is present but unreadable."""


def parse_timestamps(df: DataFrame, columns: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """Convert time text columns to timestamps in place; bad text becomes null."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_time(col_of(c)) for c in present})


def timestamp_failures(df: DataFrame, columns: Sequence[str] = TIME_COLUMNS) -> DataFrame:
    """(id, column_name, raw_text) for every present but unreadable time value."""
    present = [c for c in columns if c in df.columns]
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), col_of(c).alias("raw_text"))
        for c in present
    ])
    return (
        df.select("id", F.explode(entries).alias("f"))
        .where(is_unparsable_time(F.col("f.raw_text")))
        .select("id", "f.column_name", "f.raw_text")
    )


def check_timestamps(df: DataFrame, columns: Sequence[str] = TIME_COLUMNS) -> None:
    """Strict mode: raise if any time text is present but unreadable."""
    cond = None
    for c in [c for c in columns if c in df.columns]:
        bad = is_unparsable_time(col_of(c))
        cond = bad if cond is None else (cond | bad)
    if cond is None:
        return
    sample = df.where(cond).select("id", *[c for c in columns if c in df.columns]).take(3)
    if sample:
        raise UnparsableTimeError(f"unreadable time text, e.g. {sample}")


def keep_condition(columns: Sequence[str] = REQUIRED_COLUMNS):
    """All required columns non-null (start time already parsed)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & col_of(c).isNotNull()
    return cond


def raw_keep_condition():
    """The required-field test on raw rows: start time text parses and the rest are non-null."""
    return parse_time(F.col("start_time")).isNotNull() & keep_condition(REQUIRED_COLUMNS[1:])


def require_fields(df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Keep rows whose required columns are all non-null (tested before trimming)."""
    return df.where(keep_condition(columns))


def normalize_text(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Upper-case and trim the listed text columns; absent columns are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: normalize(col_of(c)) for c in present})


def numeric_columns(df: DataFrame, types: Sequence[str] = IMPUTABLE_TYPES) -> list[str]:
    """Columns whose type makes them eligible for median imputation, in order."""
    return [name for name, dtype in df.dtypes if dtype in types]


def column_medians(
    df: DataFrame, columns: Sequence[str] | None = None, exact: bool = False
) -> DataFrame:
    """(column_name, n_values, median) per numeric column.

    ``exact`` gives the lower median; otherwise an observed value within 1 %
    of rank of the middle. Nulls and NaN are ignored.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    q = column_quantiles(df, cols, quantiles=[0.5], exact=exact)
    return q.select("column_name", "n_values", F.col("value").alias("median"))


def impute_median(
    df: DataFrame, columns: Sequence[str] | None = None, exact: bool = False
) -> DataFrame:
    """Fill nulls in each numeric column with its median; the columns become double.

    NaN is kept; a column without values stays null. The medians are one
    number per column, so they enter the plan as literals.
    """
    cols = list(columns) if columns is not None else numeric_columns(df)
    if not cols:
        return df
    found = {r["column_name"]: r["median"] for r in column_medians(df, cols, exact=exact).collect()}
    filled = {
        c: F.coalesce(col_of(c).cast("double"), F.lit(found.get(c)).cast("double"))
        for c in cols
    }
    return df.withColumns(filled)


def add_calendar_parts(df: DataFrame, column: str = "start_time") -> DataFrame:
    ts = col_of(column)
    return df.withColumns({
        "Year": F.year(ts),
        "Month": F.month(ts),
        "Hour": F.hour(ts),
        "DayOfWeek": F.dayofweek(ts),
    })


def add_labels(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "Time_Period": time_period(F.col("Hour")),
        "Severity_Category": severity_label(F.col("severity")),
    })


def kept_rows(raw: DataFrame) -> DataFrame:
    """Parsed, filtered and normalised rows, before imputation (fully lazy)."""
    return normalize_text(require_fields(parse_timestamps(raw)))


def enrich(df: DataFrame) -> DataFrame:
    return add_labels(add_calendar_parts(df))


def clean_accidents(raw: DataFrame, impute: bool = True, exact_medians: bool = False) -> DataFrame:
    """Parse, filter, normalise, optionally impute, then derive the six columns."""
    kept = kept_rows(raw)
    if impute:
        kept = impute_median(kept, exact=exact_medians)
    return enrich(kept)


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Rows the required-field filter drops, with every reason, in a fixed order.

    The cheap keep test runs first, so the reason list is built only for
    the few dropped rows.
    """
    st = F.col("start_time")
    dropped = raw.where(~F.coalesce(raw_keep_condition(), F.lit(False)))
    reasons = F.array_compact(F.array(
        F.when(st.isNull(), F.lit("start_time_missing")),
        F.when(is_unparsable_time(st), F.lit("start_time_unparsable")),
        F.when(F.col("state").isNull(), F.lit("state_missing")),
        F.when(F.col("city").isNull(), F.lit("city_missing")),
        F.when(F.col("severity").isNull(), F.lit("severity_missing")),
    ))
    return dropped.select("id", st.alias("raw_start_time"), reasons.alias("reasons"))
