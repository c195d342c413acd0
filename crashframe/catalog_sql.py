"""Reference SQL (DuckDB dialect) for the catalog queries whose results plain
SQL can state exactly. Each constant runs over views named like the tables
(``accidents``, ``accident_updates``) and returns the same columns as the
catalog function of the same name; tests compare the two.

Dialect notes: DuckDB's ``dayofweek`` counts Sunday as 0 (Spark: 1), its
``year`` is BIGINT (Spark: INT), its ``upper`` maps 'ß' to 'ẞ' (Spark: 'SS'),
and its plain ``trim`` strips only spaces, like Spark's.
"""

from __future__ import annotations

# Time text accepted by the lenient parser (same pattern the Spark side uses).
_TIME_PATTERN = (
    r"^[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}"
    r"([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{0,9})?)?"
    r" ?(Z|UTC|GMT|(UTC|GMT)?[+-][0-9]{1,2}(:?[0-9]{2})?)?)?)?)?$"
)


def _parse(col: str) -> str:
    text = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({text}, '{_TIME_PATTERN}') "
        f"THEN try_cast({text} AS TIMESTAMP) END"
    )


def _norm(col: str) -> str:
    return f"trim(replace(upper({col}), 'ẞ', 'SS'), ' ')"


_FLAGS = [
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
    "roundabout", "station", "stop", "traffic_calming", "traffic_signal", "turning_loop",
]
_NUMERIC = [
    "severity", "start_lat", "start_lng", "end_lat", "end_lng", "distance_mi",
    "temperature_f", "wind_chill_f", "humidity_pct", "pressure_in", "visibility_mi",
    "wind_speed_mph", "precipitation_in",
]
_ACCIDENT_COLUMNS = (
    "id, source, severity, start_time, end_time, start_lat, start_lng, end_lat, end_lng, "
    "distance_mi, description, street, city, county, state, zipcode, country, timezone, "
    "airport_code, weather_timestamp, temperature_f, wind_chill_f, humidity_pct, pressure_in, "
    "visibility_mi, wind_direction, wind_speed_mph, precipitation_in, weather_condition, "
    + ", ".join(_FLAGS)
    + ", sunrise_sunset, civil_twilight, nautical_twilight, astronomical_twilight"
)

# Kept rows: parsed start time, raw state, city and severity all present;
# text normalised; calendar parts, part of day and severity label added.
KEPT_CTE = f"""
parsed AS (
  SELECT *, {_parse('start_time')} AS start_ts, {_parse('end_time')} AS end_ts FROM accidents
),
kept AS (
  SELECT
    id, source, severity, start_ts AS start_time, end_ts AS end_time,
    start_lat, start_lng, end_lat, end_lng, distance_mi, street,
    {_norm('city')} AS city, {_norm('county')} AS county, {_norm('state')} AS state,
    temperature_f, wind_chill_f, humidity_pct, pressure_in, visibility_mi, wind_speed_mph,
    precipitation_in, {_norm('weather_condition')} AS weather_condition,
    {_norm('sunrise_sunset')} AS sunrise_sunset, {_norm('civil_twilight')} AS civil_twilight,
    {_norm('nautical_twilight')} AS nautical_twilight,
    {", ".join(_FLAGS)},
    CAST(year(start_ts) AS INTEGER) AS "Year",
    CAST(month(start_ts) AS INTEGER) AS "Month",
    CAST(hour(start_ts) AS INTEGER) AS "Hour",
    CAST(dayofweek(start_ts) + 1 AS INTEGER) AS "DayOfWeek",
    CASE WHEN hour(start_ts) >= 6 AND hour(start_ts) < 12 THEN 'MORNING'
         WHEN hour(start_ts) >= 12 AND hour(start_ts) < 18 THEN 'AFTERNOON'
         WHEN hour(start_ts) >= 18 AND hour(start_ts) < 22 THEN 'EVENING'
         ELSE 'NIGHT' END AS "Time_Period",
    CASE severity WHEN 1 THEN 'LOW' WHEN 2 THEN 'MODERATE' WHEN 3 THEN 'HIGH'
         WHEN 4 THEN 'SEVERE' ELSE 'UNKNOWN' END AS "Severity_Category"
  FROM parsed
  WHERE start_ts IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND severity IS NOT NULL
)"""


def _with(body: str) -> str:
    return f"WITH {KEPT_CTE}\n{body}"


def _by_key(key: str) -> str:
    return _with(f'SELECT "{key}", count(*) AS "Total_Accidents" FROM kept GROUP BY 1 ORDER BY 1')


def _top(keys: list[str], k: int | None, drop_null: bool = False) -> str:
    cols = ", ".join(f'"{c}"' for c in keys)
    where = " AND ".join(f'"{c}" IS NOT NULL' for c in keys) if drop_null else "TRUE"
    limit = f" LIMIT {k}" if k is not None else ""
    return _with(
        f'SELECT {cols}, count(*) AS "Total_Accidents" FROM kept WHERE {where} '
        f'GROUP BY ALL ORDER BY "Total_Accidents" DESC, {cols}{limit}'
    )


def _top_per_group(group: str, key: str, k: int) -> str:
    return _with(f"""
SELECT "{group}", "{key}", "Total_Accidents", CAST(rank AS INTEGER) AS rank FROM (
  SELECT "{group}", "{key}", count(*) AS "Total_Accidents",
         row_number() OVER (PARTITION BY "{group}" ORDER BY count(*) DESC, "{key}") AS rank
  FROM kept GROUP BY "{group}", "{key}") WHERE rank <= {k}""")


def _count_by(keys: list[str]) -> str:
    cols = ", ".join(f'"{c}"' for c in keys)
    return _with(f'SELECT {cols}, count(*) AS "Total_Accidents" FROM kept GROUP BY ALL ORDER BY {cols}')


ACCIDENTS_BY_YEAR_SQL = _by_key("Year")
ACCIDENTS_BY_MONTH_SQL = _by_key("Month")
ACCIDENTS_BY_DAYOFWEEK_SQL = _by_key("DayOfWeek")
ACCIDENTS_BY_HOUR_SQL = _by_key("Hour")
TOP_STATES_SQL = _top(["state"], 10)
TOP_CITIES_SQL = _top(["city"], 10)
TOP_WEATHER_SQL = _top(["weather_condition"], 15, drop_null=True)
SEVERITY_DISTRIBUTION_SQL = _top(["Severity_Category"], None)
TIME_PERIOD_DISTRIBUTION_SQL = _top(["Time_Period"], None)
TOP_STATE_CITIES_SQL = _top(["state", "city"], 10)
TOP_COUNTIES_SQL = _top(["state", "county"], 10, drop_null=True)
TOP_STREETS_SQL = _top(["street"], 10, drop_null=True)
TOP_CITIES_PER_STATE_SQL = _top_per_group("state", "city", 10)
TOP_STATES_PER_YEAR_SQL = _top_per_group("Year", "state", 10)
YEAR_MONTH_COUNTS_SQL = _count_by(["Year", "Month"])
HOUR_WEEKDAY_COUNTS_SQL = _count_by(["DayOfWeek", "Hour"])
STATE_YEAR_COUNTS_SQL = _count_by(["state", "Year"])
SEVERITY_BY_TIME_PERIOD_SQL = _count_by(["Time_Period", "Severity_Category"])
WEATHER_BY_SEVERITY_SQL = _count_by(["weather_condition", "Severity_Category"])

PARSE_TIMESTAMPS_SQL = (
    f"SELECT id, {_parse('start_time')} AS start_time, {_parse('end_time')} AS end_time FROM accidents"
)

REQUIRE_FIELDS_SQL = f"""
SELECT id, start_time, state, city, severity FROM (
  SELECT id, {_parse('start_time')} AS start_time, state, city, severity FROM accidents)
WHERE start_time IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND severity IS NOT NULL"""

TIMESTAMP_VALIDATION_SQL = f"""
SELECT id, 'start_time' AS column_name, start_time AS raw_text FROM accidents
WHERE start_time IS NOT NULL AND ({_parse('start_time')}) IS NULL
UNION ALL
SELECT id, 'end_time', end_time FROM accidents
WHERE end_time IS NOT NULL AND ({_parse('end_time')}) IS NULL"""

REJECTED_ROWS_SQL = f"""
SELECT id, raw_start_time, reasons FROM (
  SELECT id, start_time AS raw_start_time,
    list_filter([
      CASE WHEN start_time IS NULL THEN 'start_time_missing' END,
      CASE WHEN start_time IS NOT NULL AND ({_parse('start_time')}) IS NULL THEN 'start_time_unparsable' END,
      CASE WHEN state IS NULL THEN 'state_missing' END,
      CASE WHEN city IS NULL THEN 'city_missing' END,
      CASE WHEN severity IS NULL THEN 'severity_missing' END], lambda x: x IS NOT NULL) AS reasons
  FROM accidents) WHERE len(reasons) > 0"""

REJECTED_REASON_COUNTS_SQL = f"""
SELECT reason, count(*) AS n_rows FROM (
  SELECT unnest(reasons) AS reason FROM ({REJECTED_ROWS_SQL})) GROUP BY reason"""

NORMALIZE_TEXT_SQL = (
    "SELECT id, "
    + ", ".join(f"{_norm(c)} AS {c}" for c in [
        "state", "city", "county", "weather_condition", "sunrise_sunset",
        "civil_twilight", "nautical_twilight"])
    + " FROM accidents"
)

CALENDAR_PARTS_SQL = _with('SELECT id, start_time, "Year", "Month", "Hour", "DayOfWeek" FROM kept')
TIME_PERIOD_SQL = _with('SELECT id, "Hour", "Time_Period" FROM kept')
SEVERITY_LABEL_SQL = _with('SELECT id, severity, "Severity_Category" FROM kept')

_MELT = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMERIC)
_MELTED = f"""numbers AS (SELECT {_MELT} FROM kept),
melted AS (
  SELECT column_name, value FROM numbers
  UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(_NUMERIC)})))"""

MEDIAN_EXACT_SQL = _with(f""", {_MELTED}
SELECT column_name,
       count(value) FILTER (WHERE NOT isnan(value)) AS n_values,
       quantile_disc(value, 0.5) FILTER (WHERE NOT isnan(value)) AS median
FROM melted GROUP BY column_name""")

MEASURE_SUMMARY_SQL = _with(f""", {_MELTED}
SELECT column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(value)) AS n_nan,
       min(value) FILTER (WHERE NOT isnan(value)) AS min,
       max(value) FILTER (WHERE NOT isnan(value)) AS max,
       avg(value) FILTER (WHERE NOT isnan(value)) AS mean,
       quantile_disc(value, 0.5) FILTER (WHERE NOT isnan(value)) AS median
FROM melted GROUP BY column_name""")

MEDIAN_MEASURES_BY_STATE_SQL = _with("""
SELECT state, count(*) AS n_rows,
  quantile_disc(temperature_f, 0.5) FILTER (WHERE NOT isnan(temperature_f)) AS median_temperature,
  quantile_disc(humidity_pct, 0.5) FILTER (WHERE NOT isnan(humidity_pct)) AS median_humidity,
  quantile_disc(visibility_mi, 0.5) FILTER (WHERE NOT isnan(visibility_mi)) AS median_visibility
FROM kept GROUP BY state""")

DAYLIGHT_DISTRIBUTION_SQL = _with(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS \"Total_Accidents\" FROM kept GROUP BY {c}"
    for c in ["sunrise_sunset", "civil_twilight", "nautical_twilight"]
))

DISTINCT_VALUES_SQL = _with(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value, count(*) AS n_rows FROM kept GROUP BY \"{c}\""
    for c in ["state", "city", "weather_condition", "sunrise_sunset", "Severity_Category", "Time_Period"]
))

DAILY_COUNTS_7DAY_SQL = _with("""
, daily AS (SELECT CAST(start_time AS DATE) AS date, count(*) AS n FROM kept GROUP BY 1),
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(date) AS lo, max(date) AS hi FROM daily),
       generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  WHERE lo IS NOT NULL)
SELECT days.date, coalesce(n, 0) AS "Total_Accidents",
       sum(coalesce(n, 0)) OVER (ORDER BY days.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS trailing_7day
FROM days LEFT JOIN daily USING (date) ORDER BY days.date""")

SEVERITY_SHARE_BY_STATE_SQL = _with("""
SELECT state, "Severity_Category", count(*) AS "Total_Accidents",
       count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
FROM kept GROUP BY state, "Severity_Category"
""")

STATE_YEARLY_CHANGE_SQL = _with("""
, c AS (SELECT state, "Year", count(*) AS n FROM kept GROUP BY ALL)
SELECT c.state, c."Year", c.n AS "Total_Accidents", p.n AS previous_year, c.n - p.n AS change
FROM c LEFT JOIN c AS p ON p.state = c.state AND p."Year" = c."Year" - 1""")

ROAD_FEATURE_COUNTS_SQL = _with(" UNION ALL ".join(
    f"SELECT '{f}' AS feature, \"Severity_Category\", count(*) FILTER (WHERE {f}) AS n_true, "
    f"count(*) AS n_rows FROM kept GROUP BY \"Severity_Category\""
    for f in _FLAGS
))

_KEEP_RAW = (
    f"({_parse('start_time')}) IS NOT NULL AND state IS NOT NULL "
    "AND city IS NOT NULL AND severity IS NOT NULL"
)

INGEST_PROFILE_SQL = (
    "SELECT count(*) AS raw_rows, CAST(46 AS INTEGER) AS raw_columns, "
    f"count(*) FILTER (WHERE {_KEEP_RAW}) AS clean_rows FROM accidents"
)

ROW_COUNTS_SQL = (
    "SELECT 'raw' AS stage, count(*) AS row_count FROM accidents UNION ALL "
    f"SELECT 'clean', count(*) FILTER (WHERE {_KEEP_RAW}) FROM accidents"
)

SOURCE_COUNTS_SQL = f"""
SELECT source, count(*) AS raw_rows, count(*) FILTER (WHERE {_KEEP_RAW}) AS kept_rows,
       count(*) - count(*) FILTER (WHERE {_KEEP_RAW}) AS dropped_rows
FROM accidents GROUP BY source"""

TEXT_VARIANTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_norm(c)} AS value, count(DISTINCT {c}) AS n_spellings, "
    f"count(*) AS n_rows FROM accidents WHERE {c} IS NOT NULL GROUP BY 2"
    for c in ["state", "city", "weather_condition"]
)

DEDUPLICATE_ACCIDENTS_SQL = "SELECT DISTINCT * FROM accidents"

DUPLICATE_IDS_SQL = """
WITH d AS (SELECT *, count(*) AS n FROM accidents GROUP BY ALL)
SELECT id, sum(n) AS n_rows, count(*) AS n_versions FROM d GROUP BY id HAVING sum(n) >= 2"""

_MINUTES = "(epoch_us(end_time) - epoch_us(start_time)) / 60000000.0"

DURATION_SUMMARY_SQL = _with(f"""
SELECT "Severity_Category", count(*) AS n_rows,
       count(*) FILTER (WHERE {_MINUTES} < 0) AS n_negative,
       quantile_disc({_MINUTES}, 0.5) AS median_minutes,
       max({_MINUTES}) AS max_minutes
FROM kept WHERE end_time IS NOT NULL GROUP BY 1""")

_CHANGES_CTE = """
changes AS (
  SELECT * FROM accident_updates
  QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY received_at) = 1)"""

UPDATE_LAG_SUMMARY_SQL = f"""
WITH {_CHANGES_CTE},
lags AS (
  SELECT op, (epoch_us(received_at) - epoch_us({_parse('start_time')})) / 3600000000.0 AS h
  FROM changes WHERE ({_parse('start_time')}) IS NOT NULL)
SELECT op, count(*) AS n_changes, count(*) FILTER (WHERE h > 24) AS n_late,
       count(*) FILTER (WHERE h < 0) AS n_early, quantile_disc(h, 0.5) AS median_hours,
       max(h) AS max_hours
FROM lags GROUP BY op"""

UPSERT_CORRECTIONS_SQL = f"""
WITH {_CHANGES_CTE},
latest AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, update_id DESC) = 1)
SELECT {_ACCIDENT_COLUMNS} FROM accidents a WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = a.id)
UNION ALL
SELECT {_ACCIDENT_COLUMNS} FROM latest WHERE op <> 'delete'"""

ACCIDENT_VERSION_HISTORY_SQL = f"""
WITH {_CHANGES_CTE}
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, update_id, op,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to,
       (row_number() OVER w = count(*) OVER (PARTITION BY id)) AND op <> 'delete' AS is_current,
       severity, end_time, weather_condition
FROM changes WINDOW w AS (PARTITION BY id ORDER BY received_at, update_id)"""

STREAMING_DEDUPE_UPDATES_SQL = f"WITH {_CHANGES_CTE} SELECT update_id, op, received_at, id FROM changes"

TEMPORAL_BUNDLE_SQL = _with(" UNION ALL ".join(
    f"SELECT '{m}' AS metric, CAST(\"{k}\" AS VARCHAR) AS label, count(*) AS value FROM kept GROUP BY \"{k}\""
    for m, k in [("by_year", "Year"), ("by_month", "Month"), ("by_dayofweek", "DayOfWeek")]
))

_RANKED = [
    ("top_states", "state", 10, False),
    ("top_cities", "city", 10, False),
    ("top_weather", "weather_condition", 15, True),
    ("severity_distribution", "Severity_Category", None, False),
    ("time_period_distribution", "Time_Period", None, False),
]


def _ranked_part(metric: str, key: str, k: int | None, drop_null: bool, source: str = "kept") -> str:
    where = f'WHERE "{key}" IS NOT NULL' if drop_null else ""
    cut = f"WHERE rank <= {k}" if k is not None else ""
    return (
        f"SELECT '{metric}' AS metric, label, value, CAST(rank AS INTEGER) AS rank FROM ("
        f"SELECT CAST(\"{key}\" AS VARCHAR) AS label, count(*) AS value, "
        f"row_number() OVER (ORDER BY count(*) DESC, CAST(\"{key}\" AS VARCHAR)) AS rank "
        f"FROM {source} {where} GROUP BY \"{key}\") {cut}"
    )


CATEGORICAL_BUNDLE_SQL = _with(" UNION ALL ".join(_ranked_part(*r) for r in _RANKED))


def _job_rows(source_cte: str) -> str:
    parts = [
        f"SELECT '{name}' AS metric, CAST(\"{key}\" AS VARCHAR) AS label, count(*) AS \"Total_Accidents\" "
        f"FROM kept GROUP BY \"{key}\""
        for name, key in [("accidents_by_year", "Year"), ("accidents_by_month", "Month"),
                          ("accidents_by_dayofweek", "DayOfWeek")]
    ] + [
        f"SELECT metric, label, value AS \"Total_Accidents\" FROM ({_ranked_part(*r)})" for r in _RANKED
    ]
    return f"WITH {source_cte}\n" + " UNION ALL ".join(parts)


ACCIDENT_METRICS_JOB_SQL = _job_rows(KEPT_CTE)

# The same job over the corrected reports: the accidents view is replaced by
# the upsert result.
CURRENT_METRICS_SQL = _job_rows(
    f"""{_CHANGES_CTE},
latest AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, update_id DESC) = 1),
current AS (
  SELECT {_ACCIDENT_COLUMNS} FROM accidents a WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.id = a.id)
  UNION ALL SELECT {_ACCIDENT_COLUMNS} FROM latest WHERE op <> 'delete'),
"""
    + KEPT_CTE.replace("FROM accidents", "FROM current", 1).lstrip()
)

# Titles and axis labels of the stored datasets (name and key columns).
_CHART_LABELS = {
    "accidents_by_year": ("Accidents By Year", "Year"),
    "accidents_by_month": ("Accidents By Month", "Month"),
    "accidents_by_dayofweek": ("Accidents By Dayofweek", "Dayofweek"),
    "top_states": ("Top States", "State"),
    "top_cities": ("Top Cities", "City"),
    "top_weather": ("Top Weather", "Weather Condition"),
    "severity_distribution": ("Severity Distribution", "Severity Category"),
    "time_period_distribution": ("Time Period Distribution", "Time Period"),
}

CHART_SERIES_SQL = (
    "SELECT metric, CASE metric "
    + " ".join(f"WHEN '{m}' THEN '{t}'" for m, (t, _) in _CHART_LABELS.items())
    + " END AS title, CASE metric "
    + " ".join(f"WHEN '{m}' THEN '{x}'" for m, (_, x) in _CHART_LABELS.items())
    + " END AS x_label, 'Total Accidents' AS y_label, label, \"Total_Accidents\" AS value FROM ("
    + ACCIDENT_METRICS_JOB_SQL
    + ")"
)

STREAMING_HOURLY_COUNTS_SQL = _with("""
SELECT date_trunc('hour', start_time) AS window_start,
       date_trunc('hour', start_time) + INTERVAL 1 HOUR AS window_end,
       state, count(*) AS "Total_Accidents"
FROM kept GROUP BY ALL""")


# Column names and kinds of a raw accident report, in stored order.
_RAW_COLUMNS = [c.strip() for c in _ACCIDENT_COLUMNS.split(",")]
_DOUBLE_COLUMNS = [c for c in _NUMERIC if c != "severity"]


def _raw_audit(c: str) -> str:
    nan = f"count(*) FILTER (WHERE isnan({c}))" if c in _DOUBLE_COLUMNS else "0"
    return (f"SELECT 'raw' AS stage, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"CAST({nan} AS BIGINT) AS nan_count FROM accidents")


def _clean_audit(c: str) -> str:
    if c in ("start_time", "end_time"):
        nulls = f"count(*) FILTER (WHERE {c[:-5]}_ts IS NULL)"
    elif c in _NUMERIC:
        # Imputation fills every null unless the column has no value at all.
        nulls = (f"CASE WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE))) = 0 "
                 f"THEN count(*) FILTER (WHERE {c} IS NULL) ELSE 0 END")
    else:
        nulls = f"count(*) FILTER (WHERE {c} IS NULL)"
    nan = f"count(*) FILTER (WHERE isnan({c}))" if c in _DOUBLE_COLUMNS else "0"
    return (f"SELECT 'clean' AS stage, '{c}' AS column_name, CAST({nulls} AS BIGINT) AS null_count, "
            f"CAST({nan} AS BIGINT) AS nan_count FROM kept_all")


NULL_AUDIT_SQL = f"""
WITH parsed AS (
  SELECT *, {_parse('start_time')} AS start_ts, {_parse('end_time')} AS end_ts FROM accidents),
kept_all AS (
  SELECT * FROM parsed
  WHERE start_ts IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL AND severity IS NOT NULL)
""" + " UNION ALL ".join(
    [_raw_audit(c) for c in _RAW_COLUMNS]
    + [_clean_audit(c) for c in _RAW_COLUMNS]
    + [f"SELECT 'clean', '{d}', CAST(0 AS BIGINT), CAST(0 AS BIGINT)"
       for d in ["Year", "Month", "Hour", "DayOfWeek", "Time_Period", "Severity_Category"]]
)

NUMERIC_COLUMNS_SQL = """
SELECT CAST(position AS INTEGER) AS position, column_name, data_type FROM (
  SELECT row_number() OVER () AS position, column_name,
         CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                          WHEN 'FLOAT' THEN 'float' END AS data_type
  FROM (DESCRIBE accidents))
WHERE data_type IS NOT NULL"""

# Number text accepted as int/bigint (before the range check) and as double.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity|Inf)$|^NaN$"

CSV_SCHEMA_INFERENCE_SQL = f"""
WITH header AS (
  SELECT string_split(line, ',') AS names FROM accident_csv
  WHERE line_no = 1 ORDER BY file_name LIMIT 1),
data AS (
  SELECT regexp_extract_all(line || ',', '("[^"]*"|[^,"]*),', 1) AS fields
  FROM accident_csv WHERE line_no > 1 AND line <> ''),
cells AS (
  SELECT pos, trim(coalesce(fields[pos], ''), '"') AS v
  FROM (SELECT fields, unnest(range(1, len(names) + 1)) AS pos FROM data, header)),
flags AS (
  SELECT pos,
    count(*) FILTER (WHERE v <> '') AS n,
    count(*) FILTER (WHERE v <> '' AND NOT (regexp_matches(v, '{_INTEGER_TEXT}')
                     AND try_cast(v AS INTEGER) IS NOT NULL)) AS bad_int,
    count(*) FILTER (WHERE v <> '' AND NOT (regexp_matches(v, '{_INTEGER_TEXT}')
                     AND try_cast(v AS BIGINT) IS NOT NULL)) AS bad_bigint,
    count(*) FILTER (WHERE v <> '' AND NOT regexp_matches(v, '{_DECIMAL_TEXT}')) AS bad_double,
    count(*) FILTER (WHERE v <> '' AND ({_parse('v')}) IS NULL) AS bad_timestamp,
    count(*) FILTER (WHERE v <> '' AND lower(v) NOT IN ('true', 'false')) AS bad_boolean
  FROM cells GROUP BY pos)
SELECT CAST(pos AS INTEGER) AS position, names[pos] AS column_name,
  CASE WHEN n = 0 THEN 'string' WHEN bad_int = 0 THEN 'int' WHEN bad_bigint = 0 THEN 'bigint'
       WHEN bad_double = 0 THEN 'double' WHEN bad_timestamp = 0 THEN 'timestamp'
       WHEN bad_boolean = 0 THEN 'boolean' ELSE 'string' END AS inferred_type
FROM flags, header"""

CITY_SEVERITY_INDEX_SQL = _with("""
, rated AS (
  SELECT state, city, CAST("Severity_Category" = 'SEVERE' AS INTEGER) AS severe,
         avg(CAST("Severity_Category" = 'SEVERE' AS INTEGER)) OVER (PARTITION BY "Hour", weather_condition) AS expected
  FROM kept)
SELECT state, city, count(*) AS n_rows, CAST(sum(severe) AS BIGINT) AS n_severe, sum(expected) AS expected_severe,
       CASE WHEN sum(expected) > 0 THEN sum(severe) / sum(expected) END AS severity_index
FROM rated GROUP BY state, city""")

MAP_TILE_COUNTS_SQL = _with("""
SELECT CAST(z AS INTEGER) AS zoom, CAST(floor((start_lng + 180) / 360 * 2 ** z) AS INTEGER) AS tile_x,
       CAST(floor((1 - ln(tan(radians(start_lat)) + 1 / cos(radians(start_lat))) / pi()) / 2 * 2 ** z) AS INTEGER) AS tile_y,
       count(*) AS n_rows, count(*) FILTER (WHERE "Severity_Category" = 'SEVERE') AS n_severe
FROM (SELECT * FROM kept WHERE start_lat BETWEEN -85.0511 AND 85.0511 AND start_lng >= -180 AND start_lng < 180), range(13) zooms(z)
GROUP BY ALL""")

# Every subset of a row's conditions, numbered by the bits of a mask.
_CONDITIONS = ", ".join(["'time_period=' || \"Time_Period\"", "'weather=' || weather_condition", *(f"CASE WHEN {f} THEN '{f}' END" for f in _FLAGS)])
SEVERE_ACCIDENT_PATTERNS_SQL = _with(f"""
, alike AS (
  SELECT list_sort(list_filter([{_CONDITIONS}], lambda c: c IS NOT NULL)) AS held, count(*) AS n,
         count(*) FILTER (WHERE "Severity_Category" = 'SEVERE') AS severe
  FROM kept GROUP BY held),
subsets AS (
  SELECT list_filter(held, lambda c, i: (mask >> (i - 1)) & 1 = 1) AS conditions, n, severe
  FROM (SELECT *, unnest(range(1, CAST(2 ** len(held) AS BIGINT))) AS mask FROM alike)),
whole AS (SELECT sum(n) AS n, sum(severe) AS severe FROM alike)
SELECT conditions, CAST(sum(s.n) AS BIGINT) AS n_rows, CAST(sum(s.severe) AS BIGINT) AS n_severe, sum(s.severe) / sum(s.n) AS severe_share,
       CASE WHEN any_value(w.severe) > 0 THEN sum(s.severe) / sum(s.n) / (any_value(w.severe) / any_value(w.n)) END AS lift
FROM subsets s, whole w GROUP BY conditions HAVING sum(s.n) * 100 >= any_value(w.n)""")

METRICS_RELEASE_SQL = f"""
SELECT coalesce(o.metric, c.metric) AS metric, coalesce(o.label, c.label) AS label, o."Total_Accidents" AS old_total,
       c."Total_Accidents" AS new_total, c."Total_Accidents" - o."Total_Accidents" AS change
FROM ({ACCIDENT_METRICS_JOB_SQL}) o FULL JOIN ({CURRENT_METRICS_SQL}) c ON o.metric = c.metric AND o.label = c.label"""
