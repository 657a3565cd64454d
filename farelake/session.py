"""Spark session configuration, checkpointing and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.months import PICKUP_MONTH, Month, MonthColumns
from farelake.sources.files import Files

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_CONCURRENT_JOBS = 8

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# This much Parquet holds under a million trips, which a task can aggregate or sort without spilling.
STORED_BYTES_PER_PARTITION = 16 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 100_000

SCAN_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
# A deduplication task sorts its entire input, and trips are ten times larger in memory than in Parquet.
SCANNED_BYTES_PER_TASK = 32 * 1024 * 1024
UNBOUNDED_FILE_BYTES = 1 << 40

SESSION_SETTINGS = {
    # Trip timestamps are timezone-naive and represent UTC.
    "spark.sql.session.timeZone": "UTC",
    # Microsecond timestamps get Parquet min/max statistics, which enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each task writes only a few month partitions, so use concurrent writers to avoid sorting by month.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # The JVM does not JIT-compile methods above this bytecode size, so fall back from whole-stage codegen there.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let jobs that start with the same operators reuse compiled code from the codegen cache.
    "spark.sql.codegen.useIdInClassName": "false",
}

# Checkpoint directories created by `materialize`, keyed by the DataFrame that reads each one.
_checkpoint_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session, preserving an explicitly set scan size."""
    for name, value in SESSION_SETTINGS.items():
        spark.conf.set(name, value)
    if spark.conf.get(SCAN_SIZE_SETTING, None) is None:
        spark.conf.set(SCAN_SIZE_SETTING, SCANNED_BYTES_PER_TASK)
    return spark


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def scaled_shuffle_partitions(
    spark: SparkSession, input_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily raise the initial shuffle partition count if it is too low for `input_bytes` of Parquet.

    Adaptive query execution coalesces the partitions of any shuffle that turns out to be small.
    """
    required = min(input_bytes // STORED_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS)
    current = int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return settings(
        spark, {INITIAL_PARTITIONS_SETTING: required} if required > current else {}
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable shuffle file cleanup after each action instead of waiting for garbage collection."""
    return settings(spark, {SHUFFLE_CLEANUP_SETTING: True})


def one_task_per_file(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily prevent scans from splitting or combining input files."""
    return settings(
        spark,
        dict.fromkeys(
            (SCAN_SIZE_SETTING, "spark.sql.files.openCostInBytes"), UNBOUNDED_FILE_BYTES
        ),
    )


def separate_union_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily keep each union input's partitions separate. Otherwise single-partition inputs share one task."""
    return settings(spark, {"spark.sql.unionOutputPartitioning": False})


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory shared by all executors."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/farelake-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `df` to the checkpoint directory as Parquet and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path, compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _checkpoint_dirs[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if checkpoint_dir := _checkpoint_dirs.pop(df, None):
            Files(df.sparkSession).discard(checkpoint_dir)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few status rows. Arrow makes it a local relation that needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct)), struct
    )


def month_frame(
    spark: SparkSession, months: Iterable[Month], columns: MonthColumns = PICKUP_MONTH
) -> DataFrame:
    """Return one row per month, as a date spine that keeps months without data in a join."""
    return local_frame(spark, months, ", ".join(f"{name} int" for name in columns))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""
    items = list(items)
    if len(items) <= 1:
        return [job(item) for item in items]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
