"""Stream monthly landing files into bronze, either appending them or replacing a month's older delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.functions.convert import finite_or_null
from farelake.functions.exact import exact_sum, total_to_double
from farelake.maintenance.reissues import DELIVERY_MICROS, select_delivery_rows
from farelake.months import (
    DEFAULT_PERIOD,
    LANDING_MONTH,
    PICKUP_MONTH,
    Month,
    Period,
    count_by_month,
    in_months,
)
from farelake.plans.bronze import new_batch_id, build_next_version_metadata, to_bronze
from farelake.sources.lake import Lake
from farelake.sources.landing import with_landing_month, with_source_metadata
from farelake.sources.monthly_table import ROW_POSITION, MonthlyTable
from farelake.sources.trip_data import TripData
from farelake.sources.versioned_table import VersionedTable
from farelake.streaming.runner import (
    start_foreach_batch,
    start_named_foreach_batch,
    read_source_stream,
)
from farelake.streaming.sinks import compact_if_needed


def start_bronze_stream(
    lake: Lake,
    landed: DataFrame,
    period: Period = DEFAULT_PERIOD,
    interval: str | None = None,
) -> StreamingQuery:
    """Append landing rows to bronze exactly once. The source is a table or a directory of year=YYYY/month=MM files.

    Each micro-batch adds a few files per partition, and partitions that accumulate too many are compacted.
    """

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        lake.bronze.append(batch_df, count_by_month(batch_df), once=batch_key)
        compact_if_needed(lake.bronze)

    return start_named_foreach_batch(
        _to_bronze_rows(landed, period), lake, "bronze", interval, process_batch
    )


def versioned_bronze_table(lake: Lake) -> VersionedTable:
    """Return bronze with columns for the delivery time and the source row position, which distinguishes duplicates."""
    return lake.bronze.with_columns(
        {"delivered_at": "timestamp_ntz", "source_row": "bigint"}
    )


def start_replacement_stream(
    lake: Lake,
    reissued: DataFrame,
    period: Period = DEFAULT_PERIOD,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep only the latest valid delivery in each bronze partition. A delivery may span several micro-batches."""
    table = versioned_bronze_table(lake)

    def process_batch(batch_df: DataFrame) -> None:
        incoming = _get_latest_deliveries(batch_df)
        stored_ts = {
            month: ts
            for month, (ts, _) in _get_latest_deliveries(table.read(incoming)).items()
        }
        to_replace = {
            month: size
            for month, (ts, size) in incoming.items()
            if month not in stored_ts or ts > stored_ts[month]
        }
        to_append = {
            month: size
            for month, (ts, size) in incoming.items()
            if ts == stored_ts.get(month)
        }
        latest_df = select_delivery_rows(
            batch_df, {month: ts for month, (ts, _) in incoming.items()}, PICKUP_MONTH
        )
        table.replace(
            latest_df,
            to_replace,
            notes=build_next_version_metadata(
                lake, to_replace, {month: incoming[month][0] for month in to_replace}
            ),
        )
        new_df = latest_df.join(
            table.read(to_append), ["source_file", "source_row"], "left_anti"
        )
        table.append(new_df.select(latest_df.columns), to_append)

    bronze_df = _to_bronze_rows(reissued, period).withColumn(
        "source_row", F.col(ROW_POSITION)
    )
    return start_foreach_batch(
        bronze_df, lake, "month_replacement", interval, process_batch
    )


@query
def stream_bronze_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing trips into a new bronze table and return control totals for each month."""
    lake = Lake.scratch(spark)
    start_bronze_stream(
        lake, read_source_stream(TripData(spark, data_dir), "landing_trips")
    ).awaitTermination()
    return _compute_control_totals(
        lake.bronze,
        bronze_rows="count(*)",
        first_pickup="CAST(min(tpep_pickup_datetime) AS timestamp)",
        last_pickup="CAST(max(tpep_pickup_datetime) AS timestamp)",
    )


@query
def stream_month_replacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reissued files into a new bronze table and summarize the final delivery for each month."""
    lake = Lake.scratch(spark)
    start_replacement_stream(
        lake, read_source_stream(TripData(spark, data_dir), "reissued_trips")
    ).awaitTermination()
    return _compute_control_totals(
        versioned_bronze_table(lake),
        delivered_at="CAST(max(delivered_at) AS timestamp)",
        bronze_rows="count(*)",
    )


def _to_bronze_rows(landed: DataFrame, period: Period) -> DataFrame:
    return to_bronze(
        with_source_metadata(with_landing_month(landed)).filter(
            in_months(period, LANDING_MONTH)
        ),
        new_batch_id(),
    )


def _get_latest_deliveries(df: DataFrame) -> dict[Month, tuple[int, int]]:
    """Return the timestamp and row count of each month's latest delivery in `df`."""
    latest_df = (
        df.filter("delivered_at IS NOT NULL")
        .groupBy(*PICKUP_MONTH, *alias_columns(at=DELIVERY_MICROS))
        .count()
        .groupBy(*PICKUP_MONTH)
        .agg(*alias_columns(newest="max(struct(at, count))"))
    )
    return {
        Month(year, month): tuple(delivery)
        for year, month, delivery in latest_df.collect()
    }


def _compute_control_totals(table: MonthlyTable, **agg_exprs: str) -> DataFrame:
    totals_df = (
        table.read()
        .groupBy(*PICKUP_MONTH)
        .agg(
            *alias_columns(**agg_exprs, total=exact_sum(finite_or_null("total_amount")))
        )
    )
    return totals_df.selectExpr(
        *PICKUP_MONTH, *agg_exprs, f"{total_to_double('total')} AS sum_total_amount"
    )
