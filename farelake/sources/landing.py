"""Readers for landed trip files. Both return the raw columns plus landing_year, landing_month and source metadata."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.months import LANDING_MONTH, Month, in_months
from farelake.session import configure
from farelake.sources.files import Files
from farelake.sources.month_folders import (
    FolderContent,
    Inventory,
    find_month_folders,
    build_inventory,
)
from farelake.sources.monthly_table import ROW_POSITION

PARTITION_COLUMNS = ("year", "month")
MONTH_PATH_PATTERN = r"/(?:landing_)?year=(\d+)/(?:landing_)?month=(\d+)/"

# Up to this many months per file, scanning the file once per month is cheaper than shuffling its rows.
MAX_MONTHS_PER_FILE = 6


class Landing(Protocol):
    def inventory(self, months: Iterable[Month]) -> Inventory:
        """Group `months` by schema and report any that are missing or unreadable."""

    def read(self, months: Sequence[Month]) -> DataFrame:
        """Read the landed rows for `months`, which must belong to the same inventory group."""

    def stored_bytes(self, months: Sequence[Month]) -> int:
        """Return the size in bytes of the files containing `months`."""

    def read_all(self) -> list[DataFrame]:
        """Return all readable rows, regardless of landing month, as one DataFrame per schema."""


def with_source_metadata(rows: DataFrame) -> DataFrame:
    """Add the source file path and row index to a Parquet scan."""
    return rows.withColumns(
        {
            "source_file": F.col("_metadata.file_path"),
            ROW_POSITION: F.col("_metadata.row_index"),
        }
    )


def with_landing_month(rows: DataFrame) -> DataFrame:
    """Fill null landing month columns from the partition path, for either landing layout.

    A row with no month in its columns or path fails the job, since it would otherwise be silently dropped.
    """
    path = F.col("_metadata.file_path")
    error = F.raise_error(
        F.concat(
            F.lit("no landing month in the columns or the year=/month= folders of "),
            path,
        )
    )
    return rows.withColumns(
        {
            name: F.coalesce(
                name,
                F.regexp_extract(path, MONTH_PATH_PATTERN, group_index).try_cast("int"),
                error,
            )
            for group_index, name in enumerate(LANDING_MONTH, start=1)
        }
    )


class LandingFolder:
    """Parquet files partitioned as `year=YYYY/month=MM`. The schema may differ between months."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = configure(spark)
        self.path = path
        self._files = Files(spark)

    def inventory(self, months: Iterable[Month]) -> Inventory:
        return build_inventory(self._files, self._folders(), months)

    def read(self, months: Sequence[Month]) -> DataFrame:
        partitions = self._folders()
        reader = self.spark.read.options(basePath=self.path, mergeSchema=True)
        df = reader.parquet(*(partitions[month].path for month in months))
        return (
            with_source_metadata(df)
            .drop(*LANDING_MONTH)
            .withColumnsRenamed(dict(zip(PARTITION_COLUMNS, LANDING_MONTH)))
        )

    def stored_bytes(self, months: Sequence[Month]) -> int:
        return sum(
            self._files.size(folder.path)
            for month, folder in self._folders().items()
            if month in months
        )

    def read_all(self) -> list[DataFrame]:
        return [self.read(group) for group in self.inventory(self._folders()).groups]

    def _folders(self) -> dict[Month, FolderContent]:
        return find_month_folders(self._files, self.path, PARTITION_COLUMNS)


class LandingTable:
    """A single-schema Parquet scan whose landing_year and landing_month columns identify each row's monthly file."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = with_source_metadata(rows)

    def inventory(self, months: Iterable[Month]) -> Inventory:
        return Inventory([list(months)])

    def read(self, months: Sequence[Month]) -> DataFrame:
        return self._rows.filter(in_months(months, LANDING_MONTH))

    def stored_bytes(self, months: Sequence[Month]) -> int:
        scan = self._rows._jdf.queryExecution().analyzed().collectLeaves().head()
        return int(scan.stats().sizeInBytes())

    def read_all(self) -> list[DataFrame]:
        return [self._rows]

    def files_by_month(self, months: Sequence[Month]) -> dict[Month, dict[str, int]]:
        """Return row counts per source file for each non-empty month in `months`. Reads only the month columns.

        Returns an empty dict if the files span too many months for per-month scans to be worthwhile.
        """
        counts_df = self.read(months).groupBy("source_file", *LANDING_MONTH).count()
        files_df = counts_df.groupBy("source_file").agg(
            F.sum("count"), F.collect_list(F.struct(*LANDING_MONTH, "count"))
        )
        file_stats = files_df.collect()
        counts_by_month = defaultdict(dict)
        if (
            sum(
                count * (len(month_counts) - MAX_MONTHS_PER_FILE)
                for _, count, month_counts in file_stats
            )
            > 0
        ):
            return {}
        for source_file, _, month_counts in file_stats:
            for year, month, count in month_counts:
                counts_by_month[Month(int(year), int(month))][source_file] = count
        return dict(sorted(counts_by_month.items()))


def open_landing(spark: SparkSession, path: str) -> Landing:
    """Open `path` as a `LandingTable` if it is a file or a single Parquet dataset, otherwise as a `LandingFolder`."""
    files = Files(configure(spark))
    if files.is_file(path) or files.glob(f"{path}/{{*.parquet,landing_year=*}}"):
        return LandingTable(spark.read.parquet(path))
    return LandingFolder(spark, path)
