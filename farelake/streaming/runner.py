"""Helpers for reading Parquet files as a stream and starting streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farelake.months import LANDING_MONTH
from farelake.schema import FEED_TYPES, to_ddl, with_utc_timestamps
from farelake.session import configure
from farelake.sources.files import Files
from farelake.sources.lake import Lake
from farelake.sources.trip_data import SOURCE_TYPES, TripData


def read_stream(
    spark: SparkSession,
    path: str,
    column_types: Mapping[str, str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet stream from `path`, which may be a directory or a single file."""
    reader = configure(spark).readStream.schema(to_ddl(column_types))
    if LANDING_MONTH[0] in column_types:
        # Partition directories may not exist until after the stream starts, so the month is parsed from each file path.
        reader = reader.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark only streams directories and globs, so pass a single file as a glob that matches only that file.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if Files(spark).is_file(path) else path
    )


def read_source_stream(data: TripData, table: str) -> DataFrame:
    """Read a source table as a stream."""
    return read_stream(data.spark, data.path(table), SOURCE_TYPES[table])


def read_feed_stream(data: TripData) -> DataFrame:
    """Read the trip feed as a stream."""
    return read_stream(
        data.spark, data.path("trip_feed"), with_utc_timestamps(FEED_TYPES)
    )


def build_checkpointed_writer(
    stream: DataFrame, lake: Lake, name: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that resumes from the lake's checkpoint for the stream `name`.

    It triggers every `interval`, such as "1 minute". Without an interval, it processes all available data and stops.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", lake.stream_checkpoint(name)
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def start_foreach_batch(
    stream: DataFrame,
    lake: Lake,
    name: str,
    interval: str | None,
    process_batch: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch's new or updated rows.

    The callback must be idempotent, because a batch may be replayed after a restart.
    """
    writer = build_checkpointed_writer(stream, lake, name, interval).outputMode(
        "update"
    )
    return writer.foreachBatch(
        lambda batch_df, _batch_id: process_batch(batch_df)
    ).start()


def start_named_foreach_batch(
    stream: DataFrame,
    lake: Lake,
    name: str,
    interval: str | None,
    process_batch: Callable[[DataFrame, str], None],
) -> StreamingQuery:
    """Like `start_foreach_batch`, but also pass a globally unique batch key that is stable across replays."""

    def process_with_key(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = lake.files.read_json(f"{lake.stream_checkpoint(name)}/metadata")[
            "id"
        ]
        process_batch(batch_df, f"{stream_id}-{batch_id}")

    return (
        build_checkpointed_writer(stream, lake, name, interval)
        .outputMode("update")
        .foreachBatch(process_with_key)
        .start()
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for the duration of a `with` block. Lineage is preserved, so lost partitions can be recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
