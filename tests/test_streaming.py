"""Test that streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from farelake.catalog import load_reference_sql
from farelake.maintenance.feed_merge import merged_silver_table
from farelake.months import Month
from farelake.plans.bronze import bronze_ingestion
from farelake.plans.silver import build_silver, silver_transformation
from farelake.schema import (
    FEED_TYPES,
    LANDING_TYPES,
    LINEAGE_TYPES,
    REISSUE_TYPES,
    TRIP_KEY,
)
from farelake.sources.trip_data import TripData
from farelake.streaming import sinks
from farelake.streaming.bronze import (
    versioned_bronze_table,
    start_bronze_stream,
    start_replacement_stream,
)
from farelake.streaming.monitor import (
    monitor_table,
    start_monitor_stream,
    stream_quality_monitor,
)
from farelake.streaming.refunds import (
    refund_table,
    start_refund_stream,
    stream_refund_matching,
)
from farelake.streaming.runner import read_stream
from farelake.streaming.spans import MAX_RANGES, TimeSpan
from farelake.streaming.trips import (
    daily_subtotals_table,
    live_daily_summary,
    start_daily_summary_stream,
    start_silver_stream,
    stream_gold_daily_summary,
)
from farelake.streaming.zone_demand import (
    late_message_table,
    spell_table,
    start_spell_stream,
    start_window_stream,
    stream_zone_busy_spells,
    stream_zone_demand_windows,
    window_table,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    query_views,
    collect_rows,
    run_duckdb,
    trip,
    collect_sorted_values,
    write_parquet,
)


def split_into_shuffled_batches(data_dir, table, num_batches=3):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    random.Random(11).shuffle(rows)
    return [rows[offset::num_batches] for offset in range(num_batches)]


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Write each batch to a file and run the stream after each. Batch 1 fails once between its writes and commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    batch_ids_to_fail = {1}

    def foreach_batch_with_failure(writer, process_batch):
        def process_and_fail_once(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id in batch_ids_to_fail:
                batch_ids_to_fail.remove(batch_id)
                raise RuntimeError("stopped before the commit")

        return original_foreach_batch(writer, process_and_fail_once)

    def run_batches(batches, column_types, start_query):
        for index, rows in enumerate(batches):
            write_parquet(
                tmp_path / "arrivals" / f"{index}.parquet", rows, column_types
            )
            stream_df = read_stream(spark, str(tmp_path / "arrivals"), column_types)
            try:
                start_query(stream_df).awaitTermination()
            except StreamingQueryException as exc:
                assert "stopped before the commit" in str(exc)
                start_query(stream_df).awaitTermination()
        return stream_df

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_failure)
    return run_batches


@pytest.mark.parametrize(
    ("start", "table", "query"),
    [
        (start_daily_summary_stream, live_daily_summary, stream_gold_daily_summary),
        (start_monitor_stream, monitor_table, stream_quality_monitor),
        (start_window_stream, window_table, stream_zone_demand_windows),
        (start_spell_stream, spell_table, stream_zone_busy_spells),
        (start_refund_stream, refund_table, stream_refund_matching),
    ],
    ids=["daily", "monitor", "windows", "spells", "refunds"],
)
def test_out_of_order_feed_matches_batch_result(
    lake, awkward_dir, deliver, start, table, query
):
    deliver(
        [*split_into_shuffled_batches(awkward_dir, "trip_feed"), []],
        FEED_TYPES,
        lambda df: start(lake, df),
    )

    assert_same_rows(
        collect_rows(table(lake).read()),
        run_duckdb(awkward_dir, load_reference_sql(query)).to_pylist(),
    )


def test_silver_stream_deduplicates_to_one_source_message_per_trip(
    lake, awkward_dir, deliver, zones
):
    deliver(
        split_into_shuffled_batches(awkward_dir, "trip_feed"),
        FEED_TYPES,
        lambda df: start_silver_stream(lake, df, zones),
    )

    columns = (*TRIP_KEY, "message_id", "payment_type", "tip_amount")
    silver_rows = collect_rows(merged_silver_table(lake).read(), *columns)
    messages_by_id = {
        row["message_id"]: row
        for row in query_views(
            awkward_dir, f"SELECT {', '.join(columns)} FROM messages"
        )
    }
    assert_same_rows(
        silver_rows, query_views(awkward_dir, "SELECT unnest(trip_key) FROM feed_trips")
    )
    assert all(row == messages_by_id[row["message_id"]] for row in silver_rows)


def test_early_and_late_messages_are_routed_to_late_message_table(lake, deliver):
    pickup = datetime(2024, 1, 10)
    epsilon = timedelta(microseconds=1)
    delays = [-epsilon, timedelta(0), timedelta(hours=2), timedelta(hours=2) + epsilon]
    messages = [
        trip(pickup, message_id=index, received_at=pickup + delay)
        for index, delay in enumerate(delays)
    ]

    deliver(
        [messages[:2], messages[2:]],
        FEED_TYPES,
        lambda df: start_window_stream(lake, df),
    )

    assert collect_sorted_values(late_message_table(lake).read(), "message_id") == [
        0,
        3,
    ]
    assert collect_sorted_values(window_table(lake).read(), "trips") == [1, 1, 1, 1]


def test_out_of_order_message_merges_two_long_sessions_across_month_boundary(
    lake, deliver
):
    def make_message(minutes, location=1):
        pickup = datetime(2024, 2, 1) + timedelta(minutes=minutes)
        return trip(
            pickup,
            message_id=minutes * 10 + location,
            received_at=pickup,
            pickup_location_id=location,
        )

    messages_with_gap = [
        make_message(minutes) for minutes in range(-120, 121, 15) if minutes
    ]
    other_zone_messages = [
        make_message(minutes, location=2) for minutes in range(-150, -89, 15)
    ]

    deliver(
        [messages_with_gap + other_zone_messages, [make_message(0)]],
        FEED_TYPES,
        lambda df: start_spell_stream(lake, df),
    )

    assert collect_sorted_values(
        spell_table(lake).read(), "pickup_location_id", "first_pickup", "trips"
    ) == [
        (1, datetime(2024, 1, 31, 22), 17),
        (2, datetime(2024, 1, 31, 21, 30), 5),
    ]


def test_bronze_stream_matches_batch_load_and_feeds_silver(lake, awkward_dir, deliver):
    batches = split_into_shuffled_batches(awkward_dir, "landing_trips")
    stream_df = deliver(
        batches, LANDING_TYPES, lambda df: start_bronze_stream(lake, df)
    )
    files_before = list_data_files(lake.bronze.path)

    start_bronze_stream(lake, stream_df).awaitTermination()
    build_silver(lake, TripData(lake.spark, awkward_dir).zones())

    assert list_data_files(lake.bronze.path) == files_before
    assert len(set(collect_sorted_values(lake.bronze.read(), "source_file"))) == len(
        batches
    )
    assert_matches_sql(lake.bronze.read(), bronze_ingestion, awkward_dir, LINEAGE_TYPES)
    ignored_columns = [*LINEAGE_TYPES, "silver_processed_timestamp"]
    assert_matches_sql(
        lake.silver.read(), silver_transformation, awkward_dir, ignored_columns
    )


def test_bronze_stream_keeps_file_count_bounded(lake, deliver, monkeypatch):
    monkeypatch.setattr(sinks, "SPARE_FILES", 0)

    deliver([[trip()]] * 6, LANDING_TYPES, lambda df: start_bronze_stream(lake, df))

    assert (lake.bronze.row_counts(), len(list_data_files(lake.bronze.path))) == (
        {Month(2024, 1): 6},
        2,
    )


def test_micro_batch_aggregates_only_new_trips(lake, deliver):
    messages = [
        trip(seconds=60 + index, message_id=index, received_at=datetime(2024, 2, 1))
        for index in range(4)
    ]

    deliver(
        [messages[:3], messages[2:]],
        FEED_TYPES,
        lambda df: start_daily_summary_stream(lake, df),
    )

    assert collect_sorted_values(
        daily_subtotals_table(lake).read().distinct(), "trips"
    ) == [1, 3]
    assert collect_sorted_values(
        live_daily_summary(lake).read(), "total_trips", "total_revenue"
    ) == [(4, 48.0)]


def test_month_partition_contains_all_rows_of_latest_valid_delivery(lake, deliver):
    def make_row(delivery_day, pickup="2024-01-10"):
        return trip(
            pickup, landing_month=1, delivered_at=datetime(2024, 6, delivery_day)
        )

    batches = [
        [make_row(1)],
        [make_row(3), make_row(3), make_row(1)],
        [make_row(3), make_row(2)],
        [make_row(2), make_row(4, pickup="2024-02-10")],
    ]

    deliver(batches, REISSUE_TYPES, lambda df: start_replacement_stream(lake, df))

    assert (
        collect_sorted_values(versioned_bronze_table(lake).read(), "delivered_at")
        == [datetime(2024, 6, 3)] * 3
    )


def test_silver_stream_compacts_micro_batch_files(lake, deliver, zones, monkeypatch):
    monkeypatch.setattr(sinks, "SPARE_FILES", 0)
    batches = [
        [trip(seconds=60 + index, message_id=index, received_at=datetime(2024, 2, 1))]
        for index in range(6)
    ]

    deliver(batches, FEED_TYPES, lambda df: start_silver_stream(lake, df, zones))

    assert collect_sorted_values(
        merged_silver_table(lake).read(), "message_id"
    ) == list(range(6))
    assert len(list_data_files(lake.silver.path)) == 2


def test_running_stream_reads_one_file_per_trigger(spark, lake, tmp_path):
    for index in range(3):
        message = trip(message_id=index, received_at=datetime(2024, 1, 10, 9))
        write_parquet(tmp_path / "feed" / f"{index}.parquet", [message], FEED_TYPES)
    stream_df = read_stream(
        spark, str(tmp_path / "feed"), FEED_TYPES, files_per_batch=1
    )

    query = start_monitor_stream(lake, stream_df, interval="1 second")
    query.processAllAvailable()
    query.stop()

    assert [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ] == [1, 1, 1]
    assert collect_sorted_values(monitor_table(lake).read(), "messages") == [3]


def test_time_span_covers_all_rows_within_max_ranges_and_skips_largest_gaps(spark):
    timestamps_df = spark.range(30).selectExpr(
        "timestamp_seconds(id * id * 86400) AS moment"
    )

    span = TimeSpan.of(timestamps_df, "moment")

    assert len(span.ranges) == MAX_RANGES
    assert (
        timestamps_df.filter(span.holds("moment")).count()
        == sum(span.sizes.values())
        == 30
    )
    assert collect_sorted_values(
        spark.range(1), span.holds("timestamp_seconds(800 * 86400)")
    ) == [False]
