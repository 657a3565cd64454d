"""Read zone lookups from Parquet, a CSV file, or the stored raw lines of CSV releases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.schema import ZONE_NAMES

CSV_FIELDS = "location_id string, borough string, zone string, service_zone string"

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE"}

# Match only the first four fields of a line. The rest are unused, and too many would make Spark's CSV parser fail.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,]*+'
USED_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,3}}"

LOCATION_ID_EXPR = r"try_cast(IF(location_id RLIKE r'\A[0-9]+\z', location_id, NULL) AS int) AS location_id"


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a zone CSV with a header. Empty or missing fields, and IDs that are not all digits, become null."""
    raw_df = spark.read.schema(CSV_FIELDS).options(header=True, **CSV_OPTIONS).csv(path)
    return raw_df.selectExpr(LOCATION_ID_EXPR, *ZONE_NAMES)


def read_zone_table(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet table with the columns locationid, borough, zone and service_zone."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).selectExpr(
        "try_cast(locationid AS int) AS location_id", *ZONE_NAMES
    )


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup as CSV if `path` ends in .csv or .csv.gz, otherwise as Parquet."""
    return (
        read_zone_csv(spark, path)
        if path.lower().endswith((".csv", ".csv.gz"))
        else read_zone_table(spark, path)
    )


def parse_releases(lines: DataFrame) -> DataFrame:
    """Parse the data lines of CSV releases (released_on, line_no, line_text) into the same types as `read_zone_csv`."""
    fields = F.from_csv(
        F.regexp_extract("line_text", USED_FIELDS_PATTERN, 0), CSV_FIELDS, CSV_OPTIONS
    )
    return (
        lines.filter("line_no != 1 AND trim(line_text) != ''")
        .select("released_on", "line_no", F.inline(F.array(fields)))
        .selectExpr("released_on", "line_no", LOCATION_ID_EXPR, *ZONE_NAMES)
    )


def get_zones_by_release(lines: DataFrame) -> DataFrame:
    """Return one row per release and location, keeping the first line when a release has duplicate IDs."""
    return (
        parse_releases(lines)
        .filter("location_id IS NOT NULL")
        .groupBy("released_on", "location_id")
        .agg(F.min_by(F.struct(*ZONE_NAMES), "line_no").alias("names"))
        .select("released_on", "location_id", "names.*")
    )


def get_release_dates(df: DataFrame) -> list[date]:
    """Return the distinct released_on dates in ascending order. There is at most one release per day."""
    return sorted(
        row.released_on for row in df.select("released_on").distinct().collect()
    )


def get_latest_release(lines: DataFrame) -> DataFrame:
    """Return the zone lookup from the latest release."""
    latest_date = lines.select(F.max("released_on")).scalar()
    return get_zones_by_release(lines.filter(F.col("released_on") == latest_date)).drop(
        "released_on"
    )
