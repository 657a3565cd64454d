"""Upsert of new and corrected trip messages into silver, keeping the latest message per trip."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.months import DEFAULT_PERIOD, Month, Period, count_by_month
from farelake.operators.cleaning import SORTABLE_KEY, deduplicate_trips_by_order
from farelake.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    prefilter_by_keys,
)
from farelake.operators.messages import conform_messages, is_valid_message
from farelake.operators.zones import prepare_zone_lookup
from farelake.plans.bronze import new_batch_id, with_batch_metadata
from farelake.plans.silver import to_silver_schema, build_scratch_silver
from farelake.schema import LINEAGE_TYPES, TRIP_KEY
from farelake.session import materialize, release, scaled_shuffle_partitions
from farelake.sources.lake import Lake
from farelake.sources.landing import with_source_metadata
from farelake.sources.monthly_table import MonthlyTable
from farelake.sources.trip_data import TripData

# Stored with each trip written by a message, so that an older message merged later can't overwrite it.
# `inserted_by_feed` distinguishes trips that exist only in the feed from those first loaded from a monthly file.
MERGE_TYPES = {
    "message_id": "bigint",
    "received_at": "timestamp",
    "inserted_by_feed": "boolean",
}


def merged_silver_table(lake: Lake) -> MonthlyTable:
    """Return the silver table with the MERGE_TYPES columns, which are null for trips never written by a message."""
    return lake.silver.with_columns(MERGE_TYPES)


def get_valid_messages(feed: DataFrame, period: Period) -> DataFrame:
    """Conform the messages of a Parquet scan, add lineage columns, and keep those for valid trips in `period`."""
    with_lineage_df = with_batch_metadata(with_source_metadata(feed), new_batch_id())
    return conform_messages(with_lineage_df, *LINEAGE_TYPES).filter(
        is_valid_message(period)
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the most recently received message for each trip, breaking ties by highest message id."""
    return deduplicate_trips_by_order(
        messages, F.desc("received_at"), F.desc("message_id")
    )


def merge_feed(
    lake: Lake, feed: DataFrame, zones: DataFrame, period: Period = DEFAULT_PERIOD
) -> list[Month]:
    """Upsert a Parquet scan of messages into silver and return the months that have a valid message.

    Messages are compared only with existing trips that have a matching key. A month is rewritten at most once, and only
    if one of its trips is updated; insert-only months are appended to. The merge is idempotent, and merging the same
    messages in batches in any order produces the same trips.
    """
    table = merged_silver_table(lake)
    table.recover()
    messages = get_latest_messages(get_valid_messages(feed, period))
    incoming_df = materialize(
        to_silver_schema(
            messages, prepare_zone_lookup(zones), "message_id", "received_at"
        )
    )
    incoming_counts = count_by_month(incoming_df)
    with scaled_shuffle_partitions(lake.spark, table.stored_bytes(incoming_counts)):
        existing_df = prefilter_by_keys(
            table.read(incoming_counts),
            incoming_df,
            TRIP_KEY,
            sum(incoming_counts.values()),
        )
        upserts_df = materialize(_find_upserts(existing_df, incoming_df))
        upsert_counts = count_by_month(upserts_df)
        rewrite_counts = table.row_counts(
            count_by_month(upserts_df.filter("displaces"))
        )
        updated_keys = broadcast_if_small(
            upserts_df.filter("displaces").select(*SORTABLE_KEY)
        )
        unchanged_df = join_null_safe(
            table.read_for_rewrite(rewrite_counts),
            updated_keys,
            SORTABLE_KEY,
            "left_anti",
        )
        changes_df = upserts_df.drop("displaces")
        merged_counts = {
            month: rewrite_counts[month] + upsert_counts[month]
            for month in rewrite_counts
        }
        table.replace(
            unchanged_df.unionByName(changes_df, allowMissingColumns=True),
            merged_counts,
        )
        table.append(
            changes_df,
            {
                month: count
                for month, count in upsert_counts.items()
                if month not in rewrite_counts
            },
        )
    release(incoming_df, upserts_df)
    return sorted(incoming_counts)


def _find_upserts(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the incoming trips that are new or more recent than the existing row. `displaces` flags the updates."""
    existing_versions = existing_df.selectExpr(
        *SORTABLE_KEY, "struct(received_at, message_id) AS rival", "inserted_by_feed"
    )
    return (
        join_null_safe(incoming_df, existing_versions, SORTABLE_KEY, "left")
        .filter("rival.message_id IS NULL OR struct(received_at, message_id) > rival")
        .withColumn(
            "inserted_by_feed", F.expr("rival IS NULL OR inserted_by_feed <=> true")
        )
        .withColumn("displaces", F.expr("rival IS NOT NULL"))
        .drop("rival")
    )


@query
def silver_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, merge the feed into it, and return every stored trip with its merge action."""
    data = TripData(spark, data_dir)
    lake = build_scratch_silver(data)
    merge_feed(lake, data.table_in_utc("trip_feed"), data.zones(), data.period)
    action = "CASE WHEN message_id IS NULL THEN 'KEPT' WHEN inserted_by_feed THEN 'INSERTED' ELSE 'UPDATED' END"
    trips = merged_silver_table(lake).read()
    return trips.selectExpr(
        *TRIP_KEY,
        "passenger_count",
        "payment_type",
        "tip_amount",
        "message_id",
        f"{action} AS action",
    )
