"""Declared schemas and readers for the accident tables.

Reading with a declared schema skips inference (an extra full scan) and makes a
missing source fail at once, before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 46 columns of a raw accident report, in stored order.
ACCIDENT_DDL = (
    "id string, source string, severity int, start_time string, end_time string, "
    "start_lat double, start_lng double, end_lat double, end_lng double, distance_mi double, "
    "description string, street string, city string, county string, state string, "
    "zipcode string, country string, timezone string, airport_code string, "
    "weather_timestamp string, temperature_f double, wind_chill_f double, "
    "humidity_pct double, pressure_in double, visibility_mi double, wind_direction string, "
    "wind_speed_mph double, precipitation_in double, weather_condition string, "
    "amenity boolean, bump boolean, crossing boolean, give_way boolean, junction boolean, "
    "no_exit boolean, railway boolean, roundabout boolean, station boolean, stop boolean, "
    "traffic_calming boolean, traffic_signal boolean, turning_loop boolean, "
    "sunrise_sunset string, civil_twilight string, nautical_twilight string, "
    "astronomical_twilight string"
)
_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(), "timestamp_ntz": T.TimestampNTZType(),
}


def schema_of(ddl: str) -> T.StructType:
    """A StructType from a flat ``name type, ...`` column list."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


ACCIDENT_SCHEMA = schema_of(ACCIDENT_DDL)
ACCIDENT_COLUMNS = [f.name for f in ACCIDENT_SCHEMA.fields]

# Change feed: change metadata followed by the full new image of the report.
UPDATE_DDL = "update_id bigint, op string, received_at timestamp_ntz, " + ACCIDENT_DDL
UPDATE_SCHEMA = schema_of(UPDATE_DDL)

CSV_LINES_DDL = "file_name string, line_no bigint, line string"
CSV_LINES_SCHEMA = schema_of(CSV_LINES_DDL)

# Road-feature flags of a report.
FLAG_COLUMNS = [
    "amenity", "bump", "crossing", "give_way", "junction", "no_exit", "railway",
    "roundabout", "station", "stop", "traffic_calming", "traffic_signal", "turning_loop",
]


# Column names used by CSV report files, and the table column each one feeds.
REPORT_FILE_COLUMNS = {
    "ID": "id",
    "Severity": "severity",
    "Start_Time": "start_time",
    "End_Time": "end_time",
    "State": "state",
    "City": "city",
    "County": "county",
    "Weather_Condition": "weather_condition",
    "Temperature(F)": "temperature_f",
    "Humidity(%)": "humidity_pct",
    "Pressure(in)": "pressure_in",
    "Visibility(mi)": "visibility_mi",
    "Wind_Speed(mph)": "wind_speed_mph",
    "Precipitation(in)": "precipitation_in",
    "Sunrise_Sunset": "sunrise_sunset",
    "Civil_Twilight": "civil_twilight",
    "Nautical_Twilight": "nautical_twilight",
}


def with_table_names(df: DataFrame) -> DataFrame:
    """Rename report-file columns to the table's names; time columns stay text."""
    renamed = df
    for old, new in REPORT_FILE_COLUMNS.items():
        if old in renamed.columns:
            renamed = renamed.withColumnRenamed(old, new)
    for c in ("start_time", "end_time"):
        if c in renamed.columns:
            renamed = renamed.withColumn(c, F.col(c).cast("string"))
    return renamed


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_accidents(spark: SparkSession, path: str) -> DataFrame:
    """Raw accident reports from Parquet, with the declared schema."""
    return spark.read.schema(ACCIDENT_SCHEMA).parquet(path)


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    """The correction feed; ``received_at`` is UTC wall-clock time."""
    df = spark.read.schema(UPDATE_SCHEMA).parquet(path)
    return df.withColumn("received_at", F.col("received_at").cast("timestamp"))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of CSV report files, one row per line."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(path)


def read_csv(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    """CSV files with a header row.

    With a ``schema`` no inference pass runs; without one, types are inferred
    from all values as Spark's CSV reader does. Extra reader options pass through.
    """
    reader = spark.read.option("header", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)
