"""SCD Type 2 history of zone names across zone lookup releases. Each release is a full snapshot."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.schema import ZONE_NAMES
from farelake.sources.lake import Lake
from farelake.sources.trip_data import TripData
from farelake.sources.zone_lists import get_zones_by_release, get_release_dates

NAMES_SCHEMA = "borough string, zone string, service_zone string"
RELEASES_SCHEMA = f"location_id int, {NAMES_SCHEMA}, released_on date"
HISTORY_SCHEMA = (
    f"location_id int, version int, {NAMES_SCHEMA}, valid_from date, valid_to date"
)


def build_zone_versions(
    snapshots: DataFrame, release_dates: Sequence[date]
) -> DataFrame:
    """Return one row per location and run of consecutive releases with unchanged zone names.

    `snapshots` has one row per release and location; `release_dates` lists all releases in order. A version is valid
    from its first release (inclusive) to the first release that renames or drops the location (exclusive).
    """
    release_array = F.lit(list(release_dates)).cast("array<date>")
    name_window = Window.partitionBy("location_id", *ZONE_NAMES).orderBy("released_on")
    return (
        snapshots.repartition("location_id")
        .withColumn(
            "release", F.array_position(release_array, F.col("released_on")).cast("int")
        )
        .withColumn("run", F.col("release") - F.row_number().over(name_window))
        .groupBy("location_id", *ZONE_NAMES, "run")
        .agg(*alias_columns(valid_from="min(released_on)", last_release="max(release)"))
        .select(
            "location_id",
            F.row_number()
            .over(Window.partitionBy("location_id").orderBy("valid_from"))
            .alias("version"),
            *ZONE_NAMES,
            "valid_from",
            F.get(release_array, "last_release").alias("valid_to"),
        )
    )


def merge_releases(lake: Lake, csv_lines: DataFrame) -> None:
    """Merge CSV releases into the lake's zone history. Releases may arrive out of order or more than once.

    Snapshots are partitioned by release date and the history is rebuilt from all of them, because a
    late-arriving release can split a version that was already closed.
    """
    # A marker row with a null location records even an empty release, which closes every open version.
    markers = csv_lines.select("released_on").distinct()
    snapshots = (
        get_zones_by_release(csv_lines)
        .unionByName(markers, allowMissingColumns=True)
        .repartition("released_on")
    )
    writer = snapshots.write.partitionBy("released_on").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(lake.zone_releases)

    all_snapshots = lake.spark.read.schema(RELEASES_SCHEMA).parquet(lake.zone_releases)
    history = build_zone_versions(
        all_snapshots.filter("location_id IS NOT NULL"),
        get_release_dates(all_snapshots),
    )
    history.write.mode("overwrite").parquet(lake.zone_history)


def read_zone_history(lake: Lake) -> DataFrame:
    return lake.spark.read.schema(HISTORY_SCHEMA).parquet(lake.zone_history)


@query
def zone_lookup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all zone lookup releases into a history table and return its versions."""
    lake = Lake.scratch(spark)
    merge_releases(lake, TripData(spark, data_dir).table("zone_csv_lines"))
    return read_zone_history(lake)
