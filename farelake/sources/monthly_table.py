"""Read and write operations for a plain Parquet table partitioned by year and month.

Any Parquet reader can read the table. Concurrent writes to the same month partition are not supported.
"""

from __future__ import annotations

import dataclasses
import math
import secrets
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import identifier
from farelake.months import (
    PICKUP_MONTH,
    Month,
    MonthColumns,
    count_by_month,
    in_months,
    month_serial,
)
from farelake.schema import to_ddl
from farelake.session import (
    STORED_BYTES_PER_PARTITION,
    local_frame,
    one_task_per_file,
    run_concurrently,
)
from farelake.sources.files import Files
from farelake.sources.month_folders import (
    FolderContent,
    Inventory,
    find_month_folders,
    build_inventory,
)

# Row index within the source file, used to distribute duplicate rows evenly across output files. Not persisted.
ROW_POSITION = "_row_position"

# Output file assigned to a row. A window that includes it as a partition key needs no shuffle. Not persisted.
FILE_NUMBER = "_file_number"

# Estimated row count for each month partition that a write targets.
MonthSizes = Mapping[Month, int]

# Adds columns to a DataFrame that is already partitioned for writing. It must not shuffle.
PreWriteTransform = Callable[[DataFrame], DataFrame]

# Optional sidecar file with lineage metadata for a month partition. Table readers ignore it.
METADATA_FILE = "_note.json"
MetadataByMonth = Mapping[Month, Mapping[str, object]]


@dataclass(frozen=True)
class FileLayout:
    """Output file sizing for a month partition. Defaults to at most `files_per_month` files, regardless of size.

    Four tasks can't write a terabyte-scale partition. Set `max_rows_per_file` to let such partitions exceed the limit.
    """

    files_per_month: int = 4
    max_rows_per_file: int | None = None
    min_rows_per_file: int = 250_000

    def files_for(self, rows: int) -> int:
        target_files = min(self.files_per_month, rows // self.min_rows_per_file)
        return max(
            1,
            target_files,
            math.ceil(rows / self.max_rows_per_file) if self.max_rows_per_file else 0,
        )


@dataclass(frozen=True)
class MonthlyTable:
    """A month-partitioned table. `types` is the read schema, `key` the primary key and `order` the file sort order."""

    spark: SparkSession
    path: str
    types: Mapping[str, str]
    month_columns: MonthColumns = PICKUP_MONTH
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    layout: FileLayout = FileLayout()

    @cached_property
    def files(self) -> Files:
        return Files(self.spark)

    @property
    def staging(self) -> str:
        """Staging directory for in-progress writes, located outside the table path."""
        return f"{self.path}_staging"

    def with_columns(self, column_types: Mapping[str, str]) -> MonthlyTable:
        """Return this table with an extended schema. Added columns read as null from files that lack them."""
        return dataclasses.replace(self, types={**self.types, **column_types})

    def month_path(self, month: Month) -> str:
        year_column, month_column = self.month_columns
        return f"{self.path}/{year_column}={month.year}/{month_column}={month.month}"

    def stored_months(self) -> dict[Month, FolderContent]:
        """Return the existing month partitions, including those with no rows."""
        return find_month_folders(self.files, self.path, self.month_columns)

    def notes(self) -> dict[Month, dict]:
        """Return the sidecar metadata of each month partition that has any."""
        return {
            Month(
                *(int(name.partition("=")[2]) for name in path.split("/")[-3:-1])
            ): self.files.read_json(path)
            for path in self.files.glob(f"{self.path}/*=*/*=*/{METADATA_FILE}")
        }

    def stored_bytes(self, months: Collection[Month]) -> int:
        return sum(
            self.files.size(folder.path)
            for month, folder in self.stored_months().items()
            if month in months
        )

    def inventory(self, months: Iterable[Month]) -> Inventory:
        return build_inventory(self.files, self.stored_months(), months)

    def read(self, months: Iterable[Month] | None = None) -> DataFrame:
        """Read `months` (default: all) with the declared schema. A missing table returns an empty DataFrame."""
        if not self.files.exists(self.path):
            return local_frame(self.spark, [], to_ddl(self.types))
        df = (
            self.spark.read.schema(to_ddl(self.types))
            .parquet(self.path)
            .selectExpr(*self.types)
        )
        return (
            df if months is None else df.filter(in_months(months, self.month_columns))
        )

    def stored_types(self, groups: Sequence[Sequence[Month]]) -> list[dict[str, str]]:
        """Return the file schema of each `inventory` group, mapping lowercase column names to types."""
        partitions = self.stored_months()
        sample_dfs = run_concurrently(
            self.spark,
            lambda group: self.spark.read.parquet(partitions[group[0]].first_file),
            groups,
        )
        return [
            {name.lower(): sql_type for name, sql_type in df.dtypes}
            for df in sample_dfs
        ]

    def read_for_rewrite(self, months: Collection[Month]) -> DataFrame:
        """Read `months` with the declared schema merged with all file schemas, so a rewrite drops no columns."""
        empty_df = self.read(())
        paths = [
            partition.path
            for month, partition in self.stored_months().items()
            if month in months
        ]
        if not paths:
            return empty_df
        stored_df = self.spark.read.options(
            basePath=self.path, mergeSchema=True
        ).parquet(*paths)
        return empty_df.unionByName(stored_df, allowMissingColumns=True)

    def row_counts(self, months: Iterable[Month] | None = None) -> dict[Month, int]:
        """Return the row count of each non-empty month without reading any data columns."""
        return count_by_month(self.read(months), self.month_columns)

    def replace(
        self, rows: DataFrame, sizes: MonthSizes, *, in_place: bool = False
    ) -> None:
        """Overwrite only the month partitions in `sizes` with `rows`. Months without rows become empty partitions.

        With `in_place`, the rows are written without repartitioning.
        """
        self.recover()
        self._replace(rows, sizes, in_place)

    def rewrite(
        self, rows: DataFrame, sizes: MonthSizes, *, in_place: bool = False
    ) -> None:
        """Like `replace`, but for rows derived from this table, which could not be recomputed after a failure.

        Spark commits a partition overwrite by deleting the old directory and moving the new one in. All rows are
        therefore staged first, and `recover` publishes them if the job fails between those steps. With `in_place`,
        the final files are staged without repartitioning and then copied one-to-one.
        """
        if not sizes:
            return
        metadata_by_month = {
            month: metadata
            for month, metadata in self.notes().items()
            if month in sizes
        }
        with self.files.staging_area(f"{self.staging}/rewrites") as (
            staging_dir,
            manifest_path,
        ):
            (
                self._writer(self.as_written(rows, sizes, in_place=True))
                if in_place
                else rows.write
            ).parquet(staging_dir)
            entries = [
                [*month, row_count, metadata_by_month.get(month)]
                for month, row_count in sizes.items()
            ]
            self.files.write_json(manifest_path, {"months": entries})
            staged_df = self.spark.read.schema(rows.schema).parquet(staging_dir)
            if in_place:
                with one_task_per_file(self.spark):
                    self._overwrite(staged_df, sizes)
            else:
                self._replace(staged_df, sizes)
            self._store_notes(metadata_by_month, sizes)

    def recover(self) -> None:
        """Publish any staged rewrites left unfinished by an earlier job. Call this before reading rows to modify."""
        for staging_dir in self._pending_rewrites():
            entries = self.files.read_json(f"{staging_dir}.json")["months"]
            sizes = {
                Month(year, month): row_count for year, month, row_count, _ in entries
            }
            self._replace(self.spark.read.parquet(staging_dir), sizes)
            self._store_notes(
                {Month(year, month): metadata for year, month, _, metadata in entries},
                sizes,
            )
            self.files.write_json(
                f"{staging_dir}.published", {"months": [str(month) for month in sizes]}
            )

    def is_settled(self) -> bool:
        """Return True if no staged rewrite is being published or awaits recovery, so all partitions are complete."""
        return not self._pending_rewrites()

    def append(self, rows: DataFrame, sizes: MonthSizes) -> None:
        """Append `rows` to the month partitions in `sizes` as new files."""
        self.recover()
        if sizes:
            # With the default attempt ID, Hadoop's committer would also commit the task output of a killed job.
            commit_options = {
                "mapreduce.job.application.attempt.id": secrets.randbits(31)
            }
            self._writer(self.as_written(rows, sizes)).options(**commit_options).mode(
                "append"
            ).parquet(self.path)

    def place(self, rows: DataFrame, sizes: MonthSizes) -> DataFrame:
        """Filter `rows` to the months in `sizes` and repartition for writing. Equal keys share a FILE_NUMBER."""
        return self._spread_over_files(
            rows.filter(in_months(sizes, self.month_columns)), sizes
        )

    def worth_gathering(self, sizes: MonthSizes) -> bool:
        """Return True if there are enough rows that a shuffle costs more than planning one scan per month."""
        return sum(sizes.values()) >= self.layout.min_rows_per_file

    def gather(
        self,
        rows: DataFrame,
        sizes: MonthSizes,
        filters: Mapping[Month, Column] | None = None,
    ) -> DataFrame:
        """Coalesce `rows` from a month-partitioned source to one task per output file, without a shuffle.

        Other sources need `filters`: a predicate per month that selects its rows and also prunes files without any.
        Write the result with `in_place` inside `separate_union_partitions`.
        """
        filters = filters or {
            month: in_months([month], self.month_columns) for month in sizes
        }
        dfs = [
            rows.filter(filters[month]).coalesce(self.layout.files_for(count))
            for month, count in sizes.items()
        ]
        return reduce(DataFrame.union, dfs)

    def as_written(
        self,
        rows: DataFrame,
        sizes: MonthSizes,
        transform: PreWriteTransform | None = None,
        in_place: bool = False,
    ) -> DataFrame:
        """Prepare `rows` for writing: filter by month, repartition unless `in_place`, apply `transform` and sort."""
        output_df = (
            rows.filter(in_months(sizes, self.month_columns))
            if in_place
            else self.place(rows, sizes)
        )
        output_df = output_df.drop(ROW_POSITION, FILE_NUMBER)
        if transform:
            output_df = transform(output_df)
        return output_df.sortWithinPartitions(*self.order) if self.order else output_df

    def _pending_rewrites(self) -> list[str]:
        staging_dirs = [
            path.removesuffix(".json")
            for path in self.files.glob(f"{self.staging}/rewrites/*.json")
        ]
        return [
            staging_dir
            for staging_dir in staging_dirs
            if not self.files.exists(f"{staging_dir}.published")
        ]

    def _replace(
        self, rows: DataFrame, sizes: MonthSizes, in_place: bool = False
    ) -> None:
        if sizes:
            self._overwrite(self.as_written(rows, sizes, in_place=in_place), sizes)

    def _overwrite(self, df: DataFrame, sizes: MonthSizes) -> None:
        before = self.stored_months()
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        after = self.stored_months()
        # File names are unique per write, so an unchanged listing means the partition received no rows.
        self._store_empty(
            df, [month for month in sizes if after.get(month) == before.get(month)]
        )

    def _store_empty(self, df: DataFrame, months: Iterable[Month]) -> None:
        for month in months:
            df.drop(*self.month_columns).filter("false").write.mode(
                "overwrite"
            ).parquet(self.month_path(month))

    def _store_notes(
        self, metadata_by_month: MetadataByMonth, months: Iterable[Month]
    ) -> None:
        for month in months:
            if metadata := metadata_by_month.get(month):
                self.files.write_json(
                    f"{self.month_path(month)}/{METADATA_FILE}", metadata
                )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if self.files.exists(f"{self.path}/_spark_metadata"):
            raise ValueError(
                f"{self.path} belongs to a file sink, whose readers would not see what this job writes"
            )
        # Min/max statistics on unsorted strings don't help data skipping and require byte-by-byte comparisons.
        string_columns = [name for name, sql_type in df.dtypes if sql_type == "string"]
        statistics_options = {
            f"parquet.column.statistics.enabled#{name}": False
            for name in string_columns
        }
        writer = df.write.partitionBy(*self.month_columns).options(**statistics_options)
        # Readers can split a file only at row group boundaries.
        writer = writer.option("parquet.block.size", STORED_BYTES_PER_PARTITION)
        return writer.option("maxRecordsPerFile", self.layout.max_rows_per_file or 0)

    def _spread_over_files(self, rows: DataFrame, sizes: MonthSizes) -> DataFrame:
        """Number the output files consecutively across months and repartition `rows` by file number."""
        file_counts = [self.layout.files_for(row_count) for row_count in sizes.values()]

        def build_month_lookup(values: Iterable[int]) -> str:
            entries = ", ".join(
                f"{month.serial}L, {value}" for month, value in zip(sizes, values)
            )
            return f"map({entries})[{month_serial(self.month_columns)}]"

        file_expr = build_month_lookup(accumulate(file_counts, initial=0))
        if max(file_counts) > 1:
            hash_columns = (
                [ROW_POSITION]
                if ROW_POSITION in rows.columns
                else self.key or rows.columns
            )
            file_expr += f" + pmod(hash({', '.join(map(identifier, hash_columns))}), {build_month_lookup(file_counts)})"
        tasks_for_volume = sum(sizes.values()) // self.layout.min_rows_per_file
        num_tasks = min(
            sum(file_counts),
            max(tasks_for_volume, self.spark.sparkContext.defaultParallelism),
        )
        return (
            rows.withColumn(FILE_NUMBER, F.expr(file_expr))
            .drop(ROW_POSITION)
            .repartitionById(num_tasks, FILE_NUMBER)
        )
