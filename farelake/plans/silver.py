"""Bronze to silver: conform, clean and deduplicate trips, then enrich them with pickup and dropoff zone names."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial, reduce
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.months import (
    DEFAULT_PERIOD,
    PICKUP_MONTH,
    Month,
    count_by_month,
    is_in_month,
    in_months,
)
from farelake.operators.cleaning import clean, deduplicate_trips
from farelake.operators.conform import (
    CALENDAR_COLUMNS,
    conform,
    missing_columns,
    with_calendar_columns,
)
from farelake.operators.joins import is_broadcast
from farelake.operators.zones import prepare_zone_lookup, with_zone_names
from farelake.plans.bronze import load_bronze, new_batch_id, to_bronze
from farelake.plans.outcomes import (
    NO_DATA,
    MonthOutcome,
    StageReport,
    Status,
    isolate_failures,
    get_inventory_failures,
)
from farelake.schema import (
    LINEAGE_TYPES,
    PICKUP_MONTH_TYPES,
    RAW_TYPES,
    SILVER_TYPES,
    TRIP_DETAILS,
    TRIP_KEY,
    with_utc_timestamps,
)
from farelake.session import scaled_shuffle_partitions
from farelake.sources.lake import Lake
from farelake.sources.landing import LandingTable
from farelake.sources.monthly_table import (
    FILE_NUMBER,
    ROW_POSITION,
    MonthlyTable,
    MonthSizes,
    MetadataByMonth,
)
from farelake.sources.trip_data import TripData

# A group of months that share a schema, paired with their DataFrame.
Scan = tuple[Sequence[Month], DataFrame]

# Adds a FILE_NUMBER column derived from the trip key and repartitions by it.
Partitioner = Callable[[DataFrame], DataFrame]

# Per-month skew threshold. Up to this ratio, duplicates less than double the load on one of four tasks, even on one hot key.
MAX_DUPLICATE_RATIO = 0.25

# Long string columns whose values share a common prefix within a load.
LINEAGE_STRING_COLUMNS = ("source_file", "batch_id")


def to_silver_schema(trips: DataFrame, zones: DataFrame, *extra_cols: str) -> DataFrame:
    """Enrich deduplicated trips that carry lineage columns, and select the silver columns followed by `extra_cols`."""
    enriched = with_zone_names(with_calendar_columns(trips), zones)
    return enriched.withColumn(
        "silver_processed_timestamp", F.current_timestamp()
    ).selectExpr(*SILVER_TYPES, *extra_cols)


def to_silver(
    records: DataFrame, zones: DataFrame, partitioner: Partitioner | None = None
) -> DataFrame:
    """Transform conformed records with lineage into silver rows, repartitioned by `partitioner` if provided.

    Duplicates of a trip map to the same file, so repartitioning and deduplication can share one shuffle.
    """
    cleaned = clean(records)
    if partitioner and is_broadcast(zones):
        return to_silver_schema(
            _repartition_and_deduplicate(cleaned, partitioner), zones
        )
    trips = to_silver_schema(_deduplicate_with_lineage(cleaned), zones)
    return partitioner(trips).drop(FILE_NUMBER) if partitioner else trips


def write_silver(
    lake: Lake,
    records: DataFrame,
    zones: DataFrame,
    sizes: MonthSizes,
    notes: MetadataByMonth,
) -> None:
    """Transform `records` with `to_silver` and overwrite the months in `sizes`.

    Zone names and calendar columns would double the row width, so they are added only in the write tasks.
    """
    silver = lake.silver
    partitioner = (
        partial(silver.place, sizes=sizes)
        if sizes and not silver.layout.max_rows_per_file
        else None
    )
    silver.replace(
        to_silver(records, zones, partitioner), sizes, notes=notes, in_place=True
    )


def scan_bronze(bronze: MonthlyTable, groups: Sequence[Sequence[Month]]) -> list[Scan]:
    """Read `groups` in as few scans as their column types allow, ignoring name spelling, column order and extra columns."""
    months_by_schema = defaultdict(list)
    for group, stored_types in zip(groups, bronze.stored_types(groups)):
        months_by_schema[
            tuple(
                (name, stored_types[name]) for name in RAW_TYPES if name in stored_types
            )
        ] += group
    return [
        (
            months,
            replace(
                bronze,
                types=with_utc_timestamps(dict(types))
                | LINEAGE_TYPES
                | PICKUP_MONTH_TYPES,
            ).read(months),
        )
        for types, months in months_by_schema.items()
    ]


def conform_scans(
    scans: Iterable[Scan],
) -> tuple[DataFrame | None, list[Month], list[MonthOutcome]]:
    """Conform bronze scans with different schemas and union them into one DataFrame.

    Return the DataFrame (None if no scan is valid), its months, and a failure for each month missing a required column.
    """
    dfs, valid_months, failures = [], [], []
    for group, df in scans:
        if missing := missing_columns(df.columns):
            error = f"required columns are absent: {', '.join(missing)}"
            failures += [
                MonthOutcome(
                    month, Status.BAD_SCHEMA, error, {"missing_columns": missing}
                )
                for month in group
            ]
        else:
            position_cols = [ROW_POSITION] if ROW_POSITION in df.columns else []
            dfs.append(conform(df, *LINEAGE_TYPES, *PICKUP_MONTH, *position_cols))
            valid_months += group
    return (
        reduce(DataFrame.unionByName, dfs) if dfs else None,
        sorted(valid_months),
        failures,
    )


def build_silver(
    lake: Lake, zones: DataFrame, months: Iterable[Month] = DEFAULT_PERIOD
) -> StageReport:
    """Rebuild `months` of the silver table from bronze in a single write.

    A month with no valid trips is written as empty. A month that is missing from bronze or lacks a required column
    fails, and its existing silver data is left unchanged.
    """
    zones = prepare_zone_lookup(zones)
    lake.bronze.recover()
    inventory = lake.bronze.inventory(months)
    # Tag each silver month with the bronze version it was built from.
    metadata = {
        month: {"version": version}
        for month, version in lake.bronze.numbers_in_force().items()
        if version > 1
    }

    def build_batch(batch: Sequence[Month]) -> list[MonthOutcome]:
        records, valid_months, failures = conform_scans(
            scan_bronze(lake.bronze, inventory.groups_of(batch))
        )
        if not valid_months:
            return failures
        bronze_counts = dict.fromkeys(valid_months, 0) | lake.bronze.row_counts(
            valid_months
        )
        write_silver(
            lake,
            records.filter(is_in_month("pickup_datetime", PICKUP_MONTH)),
            zones,
            bronze_counts,
            metadata,
        )
        silver_counts = lake.silver.row_counts(valid_months)
        return failures + [
            _reconcile_row_counts(lake, m, bronze_counts[m], silver_counts.get(m, 0))
            for m in valid_months
        ]

    with scaled_shuffle_partitions(
        lake.spark, lake.bronze.stored_bytes(inventory.readable)
    ):
        return StageReport(
            "silver",
            get_inventory_failures(inventory)
            + isolate_failures(inventory.readable, build_batch),
        )


def read_landed_records(data: TripData) -> DataFrame:
    """Read landing data as conformed records with lineage, equivalent to what a bronze load would produce."""
    raw_records = LandingTable(data.table_in_utc("landing_trips")).read(
        list(data.period)
    )
    return conform(
        to_bronze(raw_records, new_batch_id()), *LINEAGE_TYPES, *PICKUP_MONTH
    )


def build_scratch_silver(data: TripData) -> Lake:
    """Create a scratch lake and write silver directly from landing data, for jobs that don't need a bronze table."""
    lake = Lake.scratch(data.spark)
    records = read_landed_records(data)
    with scaled_shuffle_partitions(
        data.spark, lake.files.size(data.path("landing_trips"))
    ):
        write_silver(
            lake,
            records,
            prepare_zone_lookup(data.zones()),
            count_by_month(records),
            notes={},
        )
    return lake


def build_scratch_bronze_and_silver(data: TripData) -> Lake:
    """Create a scratch lake and run the bronze and silver stages in it."""
    lake = Lake.scratch(data.spark)
    bronze = load_bronze(lake, data.landing(), data.period).raise_if_failed(
        tolerate=NO_DATA
    )
    build_silver(lake, data.zones(), bronze.good_months).raise_if_failed()
    return lake


@query
def silver_transformation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, build silver from it and return the stored trips."""
    return build_scratch_bronze_and_silver(TripData(spark, data_dir)).silver.read()


def _deduplicate_with_lineage(records: DataFrame, *partition_cols: str) -> DataFrame:
    return deduplicate_trips(records, (*TRIP_DETAILS, *LINEAGE_TYPES), partition_cols)


def _repartition_and_deduplicate(
    records: DataFrame, partitioner: Partitioner
) -> DataFrame:
    """Repartition cleaned records with `partitioner` and deduplicate trips within each partition.

    The common prefix of each lineage string column is stripped to reduce shuffle and sort size, then restored.
    """
    df = _with_month(records.select(*TRIP_KEY, *TRIP_DETAILS, *LINEAGE_TYPES))
    duplicate_ratio = 1 - F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(*TRIP_KEY))
    ) / F.count("*")
    min_max_aggs = [
        F.array_compact(F.array(F.min(name), F.max(name))).alias(name)
        for name in LINEAGE_STRING_COLUMNS
    ]
    month_stats = (
        df.groupBy(*PICKUP_MONTH)
        .agg(duplicate_ratio.alias("copies"), *min_max_aggs)
        .collect()
    )

    skewed_months = [
        Month(*row[:2]) for row in month_stats if row.copies > MAX_DUPLICATE_RATIO
    ]
    prefixes = {
        name: commonprefix([value for row in month_stats for value in row[name]])
        for name in LINEAGE_STRING_COLUMNS
    }
    stripped = df.withColumns(
        {
            name: F.substr(name, F.lit(len(prefix) + 1))
            for name, prefix in prefixes.items()
        }
    )
    trips = _deduplicate_with_lineage(
        partitioner(_deduplicate_skewed_months(stripped, skewed_months)), FILE_NUMBER
    )
    return trips.withColumns(
        {name: F.concat(F.lit(prefix), name) for name, prefix in prefixes.items()}
    )


def _deduplicate_skewed_months(
    records: DataFrame, skewed_months: Sequence[Month]
) -> DataFrame:
    """Deduplicate `skewed_months` early so their duplicates cannot overload a write task. Other months pass through.

    The estimated duplicate ratio only affects which step removes duplicates; they are always removed.
    """
    if not skewed_months:
        return records
    deduplicated = _with_month(
        _deduplicate_with_lineage(records.filter(in_months(skewed_months)))
    )
    return records.filter(f"NOT {in_months(skewed_months)}").unionByName(deduplicated)


def _with_month(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {name: F.expr(CALENDAR_COLUMNS[name]) for name in PICKUP_MONTH}
    )


def _reconcile_row_counts(
    lake: Lake, month: Month, bronze_rows: int, silver_rows: int
) -> MonthOutcome:
    counts = {
        "bronze_rows": bronze_rows,
        "silver_rows": silver_rows,
        "rejected_rows": bronze_rows - silver_rows,
    }
    return MonthOutcome(
        month, facts={**counts, "output_path": lake.silver.month_path(month)}
    )
