"""Named accident queries over a folder of Parquet tables.

Each function takes a Spark session and the folder holding ``accidents.parquet``
(and, where needed, ``accident_updates.parquet`` or ``accident_csv.parquet``)
and returns a lazy DataFrame with the columns its docstring names. Queries
that must write results (the batch job, streams) write under the session's
checkpoint folder and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashframe.functions.columns import minutes_between, parse_time
from crashframe.operators import changes as CH
from crashframe.operators import clean as C
from crashframe.operators import closures
from crashframe.operators import csv_lines as CSV
from crashframe.operators import dedupe as D
from crashframe.operators import forecast as FC
from crashframe.operators import level_shifts as LS
from crashframe.operators import metrics as M
from crashframe.operators import models as ML
from crashframe.operators import nearby
from crashframe.operators import profile as P
from crashframe.operators import severity as SV
from crashframe.operators import sketches as S
from crashframe.operators import spatial as SP
from crashframe.operators import weather
from crashframe.operators.quantiles import column_quantiles, lower_quantiles
from crashframe.plans import job as J
from crashframe.plans import report as R
from crashframe.plans import release, store, summaries
from crashframe.session import checkpoint_root, scratch_path, use_utc
from crashframe.sources.tables import (
    FLAG_COLUMNS,
    read_accidents,
    read_csv_lines,
    read_updates,
    table_path,
)
from crashframe.streaming import changelog
from crashframe.streaming import jobs as ST

COUNT = M.COUNT


def raw_accidents(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_accidents(spark, table_path(folder, "accidents"))


def kept(spark: SparkSession, folder: str) -> DataFrame:
    """Kept, normalised and enriched rows without imputation (lazy)."""
    return C.enrich(C.kept_rows(raw_accidents(spark, folder)))


# ---------------------------------------------------------------- cleaning


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """id, start_time, end_time parsed leniently, every input row."""
    return C.parse_timestamps(raw_accidents(spark, folder)).select("id", "start_time", "end_time")


def timestamp_validation(spark: SparkSession, folder: str) -> DataFrame:
    """id, column_name, raw_text for present but unreadable time text."""
    return C.timestamp_failures(raw_accidents(spark, folder))


def require_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows: id, parsed start_time, state, city and severity as stored."""
    raw = raw_accidents(spark, folder)
    return C.require_fields(C.parse_timestamps(raw, ["start_time"])).select(
        "id", "start_time", "state", "city", "severity"
    )


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Dropped rows with every reason: id, raw_start_time, reasons.

    The quarantine table is written next to the cleaned table and read back.
    """
    target = scratch_path(spark, "cleaned")
    paths = J.write_cleaned(spark, raw_accidents(spark, folder), target)
    return spark.read.parquet(paths["rejected"])


def rejected_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """reason, n_rows: how many dropped rows carry each drop reason.

    A row dropped for several reasons counts once under each of them.
    """
    rejected = C.rejected_rows(raw_accidents(spark, folder))
    return rejected.select(F.explode("reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_rows"))


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every row: id and the seven normalised text columns."""
    out = C.normalize_text(raw_accidents(spark, folder))
    return out.select("id", *C.TEXT_COLUMNS)


def numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """position, column_name, data_type of the imputable columns."""
    stored = spark.read.parquet(table_path(folder, "accidents"))
    rows = [
        (i + 1, name, dtype)
        for i, (name, dtype) in enumerate(stored.dtypes)
        if dtype in C.IMPUTABLE_TYPES
    ]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def median_exact(spark: SparkSession, folder: str) -> DataFrame:
    """column_name, n_values, exact lower median per numeric column."""
    k = C.kept_rows(raw_accidents(spark, folder))
    return C.column_medians(k, exact=True)


def median_approx(spark: SparkSession, folder: str) -> DataFrame:
    """column_name, n_values, median within 1 % of rank per numeric column."""
    k = C.kept_rows(raw_accidents(spark, folder))
    return C.column_medians(k, exact=False)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """id and the thirteen numeric columns, nulls filled with medians."""
    k = C.kept_rows(raw_accidents(spark, folder))
    cols = C.numeric_columns(k)
    return C.impute_median(k.select("id", *cols), cols).select("id", *cols)


def clean_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned, imputed and enriched accident table."""
    return C.clean_accidents(raw_accidents(spark, folder))


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    return kept(spark, folder).select("id", "start_time", "Year", "Month", "Hour", "DayOfWeek")


def time_period(spark: SparkSession, folder: str) -> DataFrame:
    return kept(spark, folder).select("id", "Hour", "Time_Period")


def severity_label(spark: SparkSession, folder: str) -> DataFrame:
    return kept(spark, folder).select("id", "severity", "Severity_Category")


# ---------------------------------------------------------------- single metrics


def accidents_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return M.by_key(kept(spark, folder), "Year")


def accidents_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return M.by_key(kept(spark, folder), "Month")


def accidents_by_dayofweek(spark: SparkSession, folder: str) -> DataFrame:
    return M.by_key(kept(spark, folder), "DayOfWeek")


def accidents_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Kept accidents per hour of day (0-23) of the start time, in Hour order."""
    return M.by_key(kept(spark, folder), "Hour")


def top_states(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_k(kept(spark, folder), ["state"], 10)


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_k(kept(spark, folder), ["city"], 10)


def top_weather(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_k(kept(spark, folder), ["weather_condition"], 15, drop_null_keys=True)


def severity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_k(kept(spark, folder), ["Severity_Category"], None)


def time_period_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_k(kept(spark, folder), ["Time_Period"], None)


def top_state_cities(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_k(kept(spark, folder), ["state", "city"], 10)


def top_counties(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_k(kept(spark, folder), ["state", "county"], 10, drop_null_keys=True)


def top_streets(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_k(kept(spark, folder), ["street"], 10, drop_null_keys=True)


def top_cities_per_state(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_k_per_group(kept(spark, folder), ["state"], ["city"], 10)


def top_states_per_year(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_k_per_group(kept(spark, folder), ["Year"], ["state"], 10)


def year_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.count_by(kept(spark, folder), ["Year", "Month"]).orderBy("Year", "Month")


def hour_weekday_counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.count_by(kept(spark, folder), ["DayOfWeek", "Hour"])


def state_year_counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.count_by(kept(spark, folder), ["state", "Year"])


def severity_by_time_period(spark: SparkSession, folder: str) -> DataFrame:
    return M.count_by(kept(spark, folder), ["Time_Period", "Severity_Category"])


def weather_by_severity(spark: SparkSession, folder: str) -> DataFrame:
    return M.count_by(kept(spark, folder), ["weather_condition", "Severity_Category"])


def daylight_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """column_name, value, Total_Accidents for the three daylight columns."""
    cols = ["sunrise_sunset", "civil_twilight", "nautical_twilight"]
    out = P.distinct_values(kept(spark, folder), cols)
    return out.withColumnRenamed("n_rows", COUNT)


def severity_share_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """state, Severity_Category, Total_Accidents, share of the state's rows."""
    counts = M.count_by(kept(spark, folder), ["state", "Severity_Category"])
    w = Window.partitionBy("state")
    return counts.withColumn("share", F.col(COUNT) / F.sum(COUNT).over(w))


def state_yearly_change(spark: SparkSession, folder: str) -> DataFrame:
    """state, Year, Total_Accidents, previous_year, change.

    ``lag`` runs over the aggregated (state, Year) counts, a few rows per state.
    """
    counts = M.count_by(kept(spark, folder), ["state", "Year"])
    w = Window.partitionBy("state").orderBy("Year")
    prev_year, prev_count = F.lag("Year").over(w), F.lag(COUNT).over(w)
    return (
        counts.withColumn("previous_year", F.when(prev_year == F.col("Year") - 1, prev_count))
        .withColumn("change", F.col(COUNT) - F.col("previous_year"))
    )


def daily_counts_7day(spark: SparkSession, folder: str) -> DataFrame:
    """date, Total_Accidents (zero days filled), trailing_7day.

    The per-day counts (one row per day with accidents) are materialised
    once; each day then contributes its count to itself and the six days
    after it, so trailing sums are a grouped sum rather than an ordered
    window over the whole series.
    """
    checkpoint_root(spark)
    daily = M.count_by(kept(spark, folder).withColumn("date", F.to_date("start_time")), ["date"]) \
        .checkpoint(eager=True)
    days = daily.agg(F.min("date").alias("lo"), F.max("date").alias("hi")) \
        .select(F.explode(F.sequence("lo", "hi")).alias("date"))
    contributions = daily.select(
        F.explode(F.sequence("date", F.date_add("date", 6))).alias("date"), F.col(COUNT).alias("n")
    )
    trailing = contributions.groupBy("date").agg(F.sum("n").alias("trailing_7day"))
    return (
        days.join(daily, on="date", how="left")
        .join(trailing, on="date", how="left")
        .select("date", F.coalesce(F.col(COUNT), F.lit(0)).cast("bigint").alias(COUNT),
                F.coalesce(F.col("trailing_7day"), F.lit(0)).cast("bigint").alias("trailing_7day"))
        .orderBy("date")
    )


def road_feature_counts(spark: SparkSession, folder: str) -> DataFrame:
    """feature, Severity_Category, n_true, n_rows for the thirteen road flags."""
    k = kept(spark, folder)
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(F.col(f)).alias(f) for f in FLAG_COLUMNS
    ]
    per_cat = k.groupBy("Severity_Category").agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("n_true")) for f in FLAG_COLUMNS
    ])
    return per_cat.select("Severity_Category", "n_rows", F.inline(entries)).select(
        "feature", "Severity_Category", "n_true", "n_rows"
    )


# ---------------------------------------------------------------- bundles


def temporal_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """metric (by_year, by_month, by_dayofweek), label, value, from one scan."""
    specs = M.ACCIDENT_METRICS[:3]
    counts = M.long_counts(kept(spark, folder), specs)
    name = F.lit(None).cast("string")
    for full, short in M.TEMPORAL_NAMES.items():
        name = F.when(F.col("metric") == full, short).otherwise(name)
    return counts.select(name.alias("metric"), "label", "value")


def categorical_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """metric, label, value, rank for the five ranked metrics, from one scan."""
    specs = M.ACCIDENT_METRICS[3:]
    counts = M.long_counts(kept(spark, folder), specs)
    return M.rank_long(counts, specs).select("metric", "label", "value", "rank")


# ---------------------------------------------------------------- profiles


def ingest_profile(spark: SparkSession, folder: str) -> DataFrame:
    return P.ingest_profile(raw_accidents(spark, folder))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    prof = P.ingest_profile(raw_accidents(spark, folder))
    return prof.select(F.inline(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw_rows").alias("row_count")),
        F.struct(F.lit("clean").alias("stage"), F.col("clean_rows").alias("row_count")),
    )))


def source_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.source_counts(raw_accidents(spark, folder))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["state", "city", "weather_condition", "sunrise_sunset", "Severity_Category", "Time_Period"]
    return P.distinct_values(kept(spark, folder), cols)


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_accidents(spark, folder)
    return P.null_audit(raw, "raw").unionByName(P.null_audit(C.clean_accidents(raw), "clean"))


def text_variants(spark: SparkSession, folder: str) -> DataFrame:
    return P.text_variants(raw_accidents(spark, folder), ["state", "city", "weather_condition"])


def measure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per numeric column: counts, min, max, mean and exact lower median."""
    k = C.kept_rows(raw_accidents(spark, folder))
    cols = C.numeric_columns(k)
    summary = P.numeric_summary(k, cols)
    med = C.column_medians(k, cols, exact=True).select("column_name", "median")
    return summary.join(med, on="column_name", how="left").select(
        "column_name", "n_rows", "n_null", "n_nan", "min", "max", "mean", "median"
    )


def median_measures_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: kept rows and exact lower medians of three weather measures."""
    k = C.kept_rows(raw_accidents(spark, folder))
    measures = {"temperature_f": "median_temperature", "humidity_pct": "median_humidity",
                "visibility_mi": "median_visibility"}
    q = column_quantiles(k, list(measures), ["state"], [0.5], exact=True)
    wide = q.groupBy("state").pivot("column_name", list(measures)).agg(F.first("value"))
    n = M.count_by(k, ["state"], name="n_rows")
    return n.join(wide, on="state", how="left").select(
        "state", "n_rows", *[F.col(c).alias(a) for c, a in measures.items()]
    )


def _durations(spark: SparkSession, folder: str) -> DataFrame:
    k = kept(spark, folder).where(F.col("end_time").isNotNull())
    return k.withColumn("minutes", minutes_between(F.col("start_time"), F.col("end_time")))


def duration_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per severity category: rows, negative durations, lower median and max minutes."""
    d = _durations(spark, folder)
    stats = d.groupBy("Severity_Category").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("minutes") < 0).alias("n_negative"),
        F.max("minutes").alias("max_minutes"),
    )
    med = lower_quantiles(d.select("Severity_Category", F.col("minutes").alias("value")),
                          ["Severity_Category"], [0.5])
    return stats.join(med.select("Severity_Category", F.col("value").alias("median_minutes")),
                      on="Severity_Category", how="left").select(
        "Severity_Category", "n_rows", "n_negative", "median_minutes", "max_minutes")


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    d = _durations(spark, folder).select("Severity_Category", F.col("minutes").alias("value"))
    q = column_quantiles(d, ["value"], ["Severity_Category"], [0.5, 0.9, 0.99], exact=False)
    return q.select("Severity_Category", "quantile", F.col("n_values").alias("n_rows"),
                    F.col("value").alias("minutes"))


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    k = C.kept_rows(raw_accidents(spark, folder))
    deciles = [round(0.1 * i, 1) for i in range(1, 10)]
    q = column_quantiles(k, C.numeric_columns(k), quantiles=deciles, exact=False)
    return q.select("column_name", "quantile", "value")


def approx_distinct_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Per state, an HyperLogLog++ estimate of its distinct city names."""
    return kept(spark, folder).groupBy("state").agg(
        F.approx_count_distinct("city", rsd=0.01).alias("n_cities_est")
    )



def approx_top_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter cities (at least 1 % of kept rows) with estimated counts."""
    return S.heavy_hitters(kept(spark, folder), "city")


# ---------------------------------------------------------------- batch job


def accident_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch job into a fresh target; return the stored rows in long form."""
    target = scratch_path(spark, "metrics_job")
    J.run_job(spark, table_path(folder, "accidents"), target)
    return J.read_metrics(spark, target)


def accident_metrics_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job twice into one target; the second run replaces the first."""
    target = scratch_path(spark, "metrics_rerun")
    source = table_path(folder, "accidents")
    J.run_job(spark, source, target)
    J.run_job(spark, source, target)
    return J.read_metrics(spark, target)


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    """Chart rows for every dataset the batch job stores."""
    target = scratch_path(spark, "chart_series")
    J.run_job(spark, table_path(folder, "accidents"), target)
    return R.chart_series(spark, target).rows


def weekly_state_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per state and ISO week, zero weeks included, with the change from the week before."""
    weeks = kept(spark, folder).groupBy("state", F.to_date(F.date_trunc("week", "start_time")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n"))
    span = weeks.agg(F.min("week_start").alias("a"), F.max("week_start").alias("b"))
    grid = weeks.select("state").distinct().join(F.broadcast(span)).select(  # the span is one row
        "state", F.explode(F.sequence("a", "b", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    before = F.lag(COUNT).over(Window.partitionBy("state").orderBy("week_start"))
    return grid.join(weeks, ["state", "week_start"], "left").select(
        "state", F.extract(F.lit("YEAROFWEEK"), "week_start").cast("int").alias("iso_year"), F.weekofyear("week_start").alias("iso_week"),
        "week_start", F.coalesce("n", F.lit(0)).cast("bigint").alias(COUNT),
    ).withColumn("previous_week", before).withColumn("change", F.col(COUNT) - F.col("previous_week"))


def accident_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly accidents per state, forecast for the coming weeks and tested on the last known ones."""
    return FC.forecast(kept(spark, folder))


def state_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks from which a state's accident level lastingly differs, season taken out."""
    return LS.level_shifts(kept(spark, folder))


def city_severity_index(spark: SparkSession, folder: str) -> DataFrame:
    """How severe each city's accidents are, given their hours and weather."""
    return SV.city_index(kept(spark, folder))


def severe_accident_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Common combinations of time of day, weather and road features, and how severe accidents are under them."""
    return SV.common_patterns(kept(spark, folder))


def open_accidents_peak(spark: SparkSession, folder: str) -> DataFrame:
    """The most accidents that blocked traffic at one moment, per state and day."""
    return closures.open_peaks(kept(spark, folder))


def secondary_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents close to an earlier one that still blocked traffic."""
    return nearby.secondary_accidents(kept(spark, folder))


def weather_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows with missing weather taken from the station's nearest report."""
    return weather.backfill_weather(kept(spark, folder))


# ---------------------------------------------------------------- stored tables


def cleaned_table_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store the cleaned table by year and state; return all of it as read back."""
    target = scratch_path(spark, "cleaned_store")
    store.store_cleaned(raw_accidents(spark, folder), target)
    return store.read_cleaned(spark, target)


def rolling_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-month figures of each state for every month, from stored daily summaries."""
    target = scratch_path(spark, "daily_summaries")
    summaries.store_daily(kept(spark, folder), target)
    return summaries.rolling_years(spark, target)


def spread_raw_rows(spark: SparkSession, folder: str, parts: int = 16) -> DataFrame:
    """Deal the raw rows evenly over parts; return the rows that each part holds."""
    target = scratch_path(spark, "spread_rows")
    store.spread_rows(raw_accidents(spark, folder), parts, target)
    return store.rows_per_part(spark, target, parts)


# ---------------------------------------------------------------- corrections


def raw_updates(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_updates(spark, table_path(folder, "accident_updates"))


def upsert_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Current reports: the changes merged into a stored current accident table.

    The table starts as the accidents table; the changes are stored beside it
    and merged when it is read.
    """
    table = scratch_path(spark, "current_table")
    changelog.create(raw_accidents(spark, folder), table)
    changelog.append(raw_updates(spark, folder), table, 1)
    return changelog.read(spark, table)


def accident_table_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per year in every version of the stored table, one for each month of changes."""
    table = scratch_path(spark, "table_versions")
    changelog.create(raw_accidents(spark, folder), table)
    changes = raw_updates(spark, folder).withColumn("month", F.to_date(F.date_trunc("month", "received_at")))
    months = [r["month"] for r in changes.select("month").distinct().orderBy("month").collect()]
    numbers = spark.createDataFrame([(0, None), *enumerate(months, 1)], "version int, month date")
    changelog.append(changes.join(F.broadcast(numbers), "month").drop("month"), table, F.col("version"))  # a row for each month
    held = changelog.read_versions(spark, table).where(C.raw_keep_condition()).groupBy(
        F.year(parse_time(F.col("start_time"))).alias("Year"), "since", "until").agg(F.count(F.lit(1)).alias("n"))
    last = F.coalesce(F.col("until") - 1, F.lit(len(months)))
    counts = held.select("Year", "n", F.explode(F.sequence("since", last)).alias("version")).groupBy("version", "Year").agg(F.sum("n").alias(COUNT))
    return counts.join(F.broadcast(numbers), "version").select("version", "month", "Year", COUNT)


def current_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The eight datasets of the batch job over the corrected reports."""
    target = scratch_path(spark, "current_metrics")
    current = CH.apply_changes(raw_accidents(spark, folder), raw_updates(spark, folder))
    J.run_metrics(spark, current, target)
    return J.read_metrics(spark, target)


def metrics_release(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the eight datasets before and after corrections; return what changed between the editions."""
    path = scratch_path(spark, "metrics_release")
    raw = raw_accidents(spark, folder)
    first = release.publish(spark, raw, path)
    release.publish(spark, CH.apply_changes(raw, raw_updates(spark, folder)), path)
    return release.compare(release.read(spark, path, first), release.read(spark, path))


def accident_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored version history, kept current by the change stream."""
    base = scratch_path(spark, "streams/version_history")
    ST.run_history(ST.update_stream(spark, folder, "accident_updates.parquet"),
                   f"{base}/history", f"{base}/checkpoint")
    return ST.read_history(spark, f"{base}/history").select(
        "id", "version", "update_id", "op", "valid_from", "valid_to", "is_current",
        "severity", "end_time", "weather_condition")


def update_lag_summary(spark: SparkSession, folder: str, late_hours: float = 24.0) -> DataFrame:
    """Per op: changes, late and early arrivals, lower median and max lag in hours."""
    lags = CH.change_lags(raw_updates(spark, folder))
    stats = CH.lag_stats(lags, late_hours)
    med = lower_quantiles(lags.select("op", F.col("lag_hours").alias("value")), ["op"], [0.5])
    return stats.join(med.select("op", F.col("value").alias("median_hours")), on="op", how="left") \
        .select("op", "n_changes", "n_late", "n_early", "median_hours", "max_hours")


# ---------------------------------------------------------------- raw audits


def deduplicate_accidents(spark: SparkSession, folder: str) -> DataFrame:
    return D.deduplicate(raw_accidents(spark, folder))


def duplicate_ids(spark: SparkSession, folder: str) -> DataFrame:
    return D.duplicate_ids(raw_accidents(spark, folder))


# ---------------------------------------------------------------- CSV report files


def _csv_split(spark: SparkSession, folder: str):
    lines = read_csv_lines(spark, table_path(folder, "accident_csv"))
    header = CSV.header_of(lines)
    return CSV.split_lines(lines, header), header


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """position, column_name, inferred_type for each CSV header column."""
    use_utc(spark)
    split, header = _csv_split(spark, folder)
    return CSV.infer_types(split, header)


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """CSV data lines as typed rows, each column in its inferred type."""
    use_utc(spark)
    split, header = _csv_split(spark, folder)
    types = {r["column_name"]: r["inferred_type"] for r in CSV.infer_types(split, header).collect()}
    return CSV.typed_rows(split, types)


def csv_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """The batch job from raw CSV report files: its eight stored datasets."""
    use_utc(spark)
    split, _ = _csv_split(spark, folder)
    target = scratch_path(spark, "csv_metrics")
    J.run_metrics(spark, CSV.accident_rows(split), target)
    return J.read_metrics(spark, target)


# ---------------------------------------------------------------- spatial and models


def hotspot_cells(spark: SparkSession, folder: str, min_rows: int = 10) -> DataFrame:
    return SP.hotspot_cells(kept(spark, folder), min_rows)


def hotspot_severity(spark: SparkSession, folder: str) -> DataFrame:
    """How severe the accidents at each hotspot are."""
    return SP.hotspot_severity(kept(spark, folder))


def map_tile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents on each tile of a web map, from the whole country to neighbourhoods."""
    return SP.tile_counts(kept(spark, folder))


def kmeans_hotspots(spark: SparkSession, folder: str, k: int = 12) -> DataFrame:
    return SP.kmeans_centres(kept(spark, folder), k)


def severity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return ML.severity_classifier(clean_accidents(spark, folder))


def duration_regressor(spark: SparkSession, folder: str) -> DataFrame:
    return ML.duration_regressor(clean_accidents(spark, folder))


# ---------------------------------------------------------------- streams


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, f"streams/{name}")
    return f"{base}/out", f"{base}/checkpoint"


def streaming_temporal_counts(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, "temporal_counts")
    ST.run_temporal_counts(ST.accident_stream(spark, folder, "accidents.parquet"), sink, ckpt)
    return ST.read_versions(spark, sink, ST.LONG_SCHEMA)


def streaming_top_states(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, "top_states")
    ST.run_top_states(ST.accident_stream(spark, folder, "accidents.parquet"), sink, ckpt)
    return ST.read_versions(spark, sink, "state string, Total_Accidents bigint")


def streaming_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, "hourly_counts")
    ST.run_hourly_counts(ST.accident_stream(spark, folder, "accidents.parquet"), sink, ckpt)
    return ST.read_hourly(spark, sink)


def streaming_watermark_counts(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, "watermark_counts")
    ST.run_watermark_counts(ST.update_stream(spark, folder, "accident_updates.parquet"), sink, ckpt)
    return ST.read_versions(spark, sink, ST.DAILY_SCHEMA)


def streaming_dedupe_updates(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt = _stream_dirs(spark, "dedupe_updates")
    ST.run_dedupe_updates(ST.update_stream(spark, folder, "accident_updates.parquet"), sink, ckpt)
    return spark.read.schema(ST.DEDUPED_SCHEMA).parquet(sink)


def streaming_upsert(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "streams/upsert")
    changelog.create(raw_accidents(spark, folder), f"{base}/table")
    ST.run_upsert(ST.update_stream(spark, folder, "accident_updates.parquet"),
                  f"{base}/table", f"{base}/checkpoint")
    return changelog.read(spark, f"{base}/table")


def incremental_metric_refresh(spark: SparkSession, folder: str) -> DataFrame:
    base = scratch_path(spark, "streams/incremental_metrics")
    ST.run_incremental_metrics(ST.accident_stream(spark, folder, "accidents.parquet"),
                               f"{base}/datasets", f"{base}/counts", f"{base}/checkpoint")
    return J.read_metrics(spark, f"{base}/datasets")
