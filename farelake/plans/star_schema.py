"""Publish silver as a star schema for warehouses and dashboards: a trip fact table with date, zone and code dimensions.

Keys are stable across loads. Date keys are yyyyMMdd and zone keys are location IDs. Code combinations get sequential
keys as they first appear. A trip's surrogate key combines its month, a hash of its natural key and a sequence number
within that month and hash bucket, because a 64-bit hash alone would start to collide at billions of trips.
"""

from collections.abc import Iterable, Mapping
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import fingerprint, alias_columns
from farelake.functions.times import date_of
from farelake.months import (
    DEFAULT_PERIOD,
    PICKUP_MONTH,
    Month,
    count_by_month,
    month_of,
    month_serial,
)
from farelake.operators.cleaning import SORTABLE_KEY
from farelake.operators.joins import join_null_safe
from farelake.operators.zones import prepare_zone_lookup
from farelake.plans.outcomes import (
    NO_DATA,
    MonthOutcome,
    StageReport,
    Status,
    get_inventory_failures,
)
from farelake.plans.silver import build_scratch_silver
from farelake.schema import (
    CHARGES,
    ROUTE,
    SILVER_TYPES,
    TRIP_ENDS,
    TRIP_KEY,
    ZONE_NAMES,
    to_ddl,
)
from farelake.session import local_frame, materialize, release
from farelake.sources.lake import Lake
from farelake.sources.monthly_table import FILE_NUMBER, MonthlyTable
from farelake.sources.trip_data import TripData

CODE_COLUMNS = ("vendor_id", "rate_code_id", "payment_type", "store_and_forward_flag")
MEASURES = (
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    *CHARGES,
    "total_amount",
)
KEY_TYPES = {
    "trip_key": "bigint",
    **{f"{end}_date_key": "int" for end in TRIP_ENDS},
    **{f"{end}_zone_key": "bigint" for end in TRIP_ENDS},
    "code_key": "bigint",
}
FACT_TYPES = KEY_TYPES | {
    name: SILVER_TYPES[name]
    for name in ("pickup_datetime", "dropoff_datetime", *MEASURES, *PICKUP_MONTH)
}
CALENDAR = {
    "calendar_year": "year(date)",
    "calendar_month": "month(date)",
    "iso_weekday": "weekday(date) + 1",
}
HASH_BITS = NUMBER_BITS = 24


class Dimension(NamedTuple):
    name: str
    types: Mapping[str, str]

    def path(self, lake: Lake) -> str:
        return f"{lake.root}/warehouse/{self.name}"

    def read(self, lake: Lake) -> DataFrame:
        """Read the dimension table. Spark broadcasts it automatically if its files are small enough."""
        if not lake.files.exists(self.path(lake)):
            return local_frame(lake.spark, [], to_ddl(self.types))
        return lake.spark.read.schema(to_ddl(self.types)).parquet(self.path(lake))

    def write(self, lake: Lake, df: DataFrame, mode: str) -> None:
        """Write `df` unless it is empty, materializing it first because it may be derived from this table."""
        materialized = materialize(df.selectExpr(*self.types))
        if not materialized.isEmpty():
            materialized.write.mode(mode).parquet(self.path(lake))
        release(materialized)


DATES = Dimension(
    "dates", {"date_key": "int", "date": "date", **dict.fromkeys(CALENDAR, "int")}
)
ZONES = Dimension(
    "zones",
    {"zone_key": "bigint", "location_id": "int", **dict.fromkeys(ZONE_NAMES, "string")},
)
TRIP_CODES = Dimension(
    "codes",
    {"code_key": "bigint", **{name: SILVER_TYPES[name] for name in CODE_COLUMNS}},
)


def fact_table(lake: Lake) -> MonthlyTable:
    return lake.table(
        "warehouse/trip_facts",
        FACT_TYPES,
        key=("trip_key",),
        order=("pickup_datetime",),
    )


def publish_star(
    lake: Lake, zones: DataFrame, months: Iterable[Month] = DEFAULT_PERIOD
) -> StageReport:
    """Load `months` from silver: update the dimensions, overwrite those fact partitions and check referential integrity.

    A month passes only if every trip has a fact row whose foreign keys each match exactly one dimension row.
    """
    inventory = lake.silver.inventory(months)
    readable_months = inventory.readable
    facts = fact_table(lake)
    facts.recover()
    trips = lake.silver.read(readable_months)
    sizes = dict.fromkeys(readable_months, 0) | lake.silver.row_counts(readable_months)
    _extend_date_dimension(lake, trips)
    _upsert_zone_dimension(lake, trips, prepare_zone_lookup(zones))
    _extend_code_dimension(lake, trips)

    incoming = join_null_safe(trips, TRIP_CODES.read(lake), CODE_COLUMNS).withColumn(
        "trip_key", F.lit(None).cast("bigint")
    )
    if facts.stored_months().keys() & sizes.keys():
        # Previously assigned surrogate keys exist only in the fact table and must survive an interrupted run.
        existing_keys = join_facts_to_dimensions(lake, readable_months).select(
            "trip_key", *TRIP_KEY
        )
        facts.rewrite(
            _to_fact_rows(
                _assign_surrogate_keys(
                    incoming.unionByName(existing_keys, allowMissingColumns=True)
                )
            ),
            sizes,
        )
    elif sizes:
        # Trips in the same key bucket (`slot`) go to the same file, so keys can be assigned in the write task.
        repartitioned = replace(facts, key=("slot",)).place(
            _with_key_bucket(incoming), sizes
        )
        facts.replace(
            _to_fact_rows(_assign_surrogate_keys(repartitioned, FILE_NUMBER)),
            sizes,
            in_place=True,
        )
    return StageReport(
        "warehouse",
        get_inventory_failures(inventory) + _check_referential_integrity(lake, sizes),
    )


def join_facts_to_dimensions(
    lake: Lake, months: Iterable[Month] | None = None
) -> DataFrame:
    """Join the fact table to all dimensions, prefixing date and zone columns with `pickup_` or `dropoff_`."""
    joined = fact_table(lake).read(months).join(TRIP_CODES.read(lake), "code_key")
    for dimension in (DATES, ZONES):
        for end in TRIP_ENDS:
            dimension_df = dimension.read(lake).toDF(
                *(f"{end}_{name}" for name in dimension.types)
            )
            joined = joined.join(dimension_df, dimension_df.columns[0])
    return joined


@query
def trip_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema incrementally (earlier years, then the last) and return each trip's keys and attributes."""
    data = TripData(spark, data_dir)
    lake = build_scratch_silver(data)
    for in_last_year in (False, True):
        months = [
            month
            for month in data.period
            if (month.year == data.period.last.year) == in_last_year
        ]
        publish_star(lake, data.zones(), months).raise_if_failed(tolerate=NO_DATA)
    zone_cols = [f"{end}_{name}" for end in TRIP_ENDS for name in ("borough", "zone")]
    return join_facts_to_dimensions(lake).select(
        *KEY_TYPES, *TRIP_KEY, *CODE_COLUMNS[1:], *zone_cols
    )


def _date_key(day: str) -> str:
    return f"year({day}) * 10000 + month({day}) * 100 + day({day})"


def _extend_date_dimension(lake: Lake, trips: DataFrame) -> None:
    """Append missing dates so the dimension is contiguous from the earliest pickup to the latest dropoff of all loads."""
    existing_dates = DATES.read(lake)
    new_dates = (
        trips.select("pickup_date", "dropoff_date")
        .union(existing_dates.select("date", "date"))
        .agg(*alias_columns(days="sequence(min(pickup_date), max(dropoff_date))"))
        .selectExpr("explode(days) AS date")
        .join(existing_dates, "date", "left_anti")
    )
    DATES.write(
        lake,
        new_dates.select(
            "date", *alias_columns(date_key=_date_key("date"), **CALENDAR)
        ),
        "append",
    )


def _upsert_zone_dimension(lake: Lake, trips: DataFrame, zones: DataFrame) -> None:
    """Upsert every location ever seen in a zone lookup or a trip, taking names from the current lookup."""
    trip_locations = trips.selectExpr(
        f"explode(array({', '.join(ROUTE)})) AS location_id"
    )
    locations = (
        trip_locations.union(zones.select("location_id"))
        .union(ZONES.read(lake).select("location_id"))
        .distinct()
    )
    dimension_df = locations.join(zones, "location_id", "left").withColumn(
        "zone_key", F.col("location_id").cast("bigint")
    )
    ZONES.write(lake, dimension_df, "overwrite")


def _extend_code_dimension(lake: Lake, trips: DataFrame) -> None:
    existing_codes = TRIP_CODES.read(lake)
    max_key = existing_codes.agg(F.max("code_key")).first()[0] or 0
    new_codes = join_null_safe(
        trips.select(*CODE_COLUMNS).distinct(),
        existing_codes,
        CODE_COLUMNS,
        "left_anti",
    )
    code_key = (
        F.row_number().over(Window.orderBy(*CODE_COLUMNS)).cast("bigint") + max_key
    )
    TRIP_CODES.write(lake, new_codes.withColumn("code_key", code_key), "append")


def _to_fact_rows(trips: DataFrame) -> DataFrame:
    return (
        trips.withColumns(
            {
                f"{end}_date_key": F.expr(_date_key(date_of(f"{end}_datetime")))
                for end in TRIP_ENDS
            }
        )
        .withColumns(
            {
                f"{end}_zone_key": F.col(f"{end}_location_id").cast("bigint")
                for end in TRIP_ENDS
            }
        )
        .select(*FACT_TYPES)
    )


def _with_key_bucket(trips: DataFrame) -> DataFrame:
    month_expr = month_serial(month_of("pickup_datetime"))
    bucket_expr = f"shiftleft({month_expr}, {HASH_BITS}) + pmod({fingerprint(*TRIP_KEY)}, {1 << HASH_BITS})"
    return trips.withColumn("slot", F.expr(bucket_expr))


def _assign_surrogate_keys(rows: DataFrame, *placed_by: str) -> DataFrame:
    """Return the rows with a null `trip_key`, assigning the trip's existing key or a new one above its bucket's maximum."""
    bucket_window = Window.partitionBy("slot", *placed_by).orderBy(*SORTABLE_KEY)
    existing_key = F.max("trip_key").over(
        bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    max_key = F.max("trip_key").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    new_key = F.coalesce(
        max_key, F.shiftleft("slot", NUMBER_BITS)
    ) + F.row_number().over(bucket_window)
    return (
        _with_key_bucket(rows)
        .withColumn("is_loaded", F.col("trip_key").isNull())
        .withColumn("trip_key", F.coalesce(existing_key, new_key))
        .filter("is_loaded")
    )


def _check_referential_integrity(
    lake: Lake, sizes: Mapping[Month, int]
) -> list[MonthOutcome]:
    """Check for duplicate dimension keys and orphaned facts. With unique keys, any orphan lowers the joined row count."""
    key_errors = [
        f"the {dimension.name} repeat a key"
        for dimension in (DATES, ZONES, TRIP_CODES)
        if not dimension.read(lake)
        .groupBy(next(iter(dimension.types)))
        .count()
        .filter("count > 1")
        .isEmpty()
    ]
    counts = count_by_month(join_facts_to_dimensions(lake, sizes))
    outcomes = []
    for month, expected in sizes.items():
        orphan_errors = (
            [f"{expected - counts.get(month, 0)} facts lack a member"]
            if counts.get(month, 0) < expected
            else []
        )
        status = Status.CHECKS_FAILED if key_errors or orphan_errors else Status.OK
        outcomes.append(
            MonthOutcome(
                month,
                status,
                "; ".join(key_errors + orphan_errors) or None,
                {"rows": expected},
            )
        )
    return outcomes
