"""Discover month partitions under a root path and group them by physical schema."""

import logging
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from farelake.months import Month, MonthColumns
from farelake.sources.files import Files

log = logging.getLogger(__name__)

SPARK_ERRORS = (PySparkException, Py4JJavaError)

# Spark's readers skip names that start with an underscore or a dot.
DATA_FILE_GLOB = "[^_.]*"


class FolderContent(NamedTuple):
    path: str
    file_count: int
    first_file: str


@dataclass(frozen=True)
class Inventory:
    """Requested months by status. Months in a group share a physical schema, so one scan can read them all."""

    groups: list[list[Month]]
    missing: list[Month] = field(default_factory=list)
    unreadable: dict[Month, str] = field(default_factory=dict)

    @property
    def readable(self) -> list[Month]:
        return sorted(month for group in self.groups for month in group)

    def groups_of(self, months: Collection[Month]) -> list[list[Month]]:
        """Return the schema groups filtered to `months`, omitting empty groups."""
        return [
            filtered
            for group in self.groups
            if (filtered := [month for month in group if month in months])
        ]


def summarize_error(error: Exception) -> str:
    """Return the first line of a Spark error message, without the stack trace."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]


def find_month_folders(
    files: Files, root: str, partition_columns: MonthColumns
) -> dict[Month, FolderContent]:
    """Return the `root/<year column>=Y/<month column>=M` partitions that contain data files, sorted by month."""
    year_column, month_column = partition_columns
    files_by_dir = defaultdict(list)
    for file_path in files.glob(
        f"{root}/{year_column}=*/{month_column}=*/{DATA_FILE_GLOB}"
    ):
        files_by_dir[file_path.rpartition("/")[0]].append(file_path)
    partitions = {
        Month(*map(int, match.groups())): FolderContent(
            directory, len(data_files), data_files[0]
        )
        for directory, data_files in files_by_dir.items()
        if (
            match := re.search(
                rf"/{year_column}=(-?\d+)/{month_column}=(\d+)$", directory
            )
        )
    }
    return dict(sorted(partitions.items()))


def build_inventory(
    files: Files, partitions: Mapping[Month, FolderContent], months: Iterable[Month]
) -> Inventory:
    """Group `months` by schema using one Parquet footer per month. Reads no rows and starts no Spark job."""
    months_by_schema = defaultdict(list)
    missing = []
    unreadable = {}
    for month in months:
        if month not in partitions:
            missing.append(month)
            continue
        try:
            schema = files.parquet_layout(partitions[month].first_file)
        except SPARK_ERRORS as error:
            unreadable[month] = summarize_error(error)
            log.warning("%s can't be read: %s", month, unreadable[month])
        else:
            months_by_schema[schema].append(month)
    return Inventory(list(months_by_schema.values()), missing, unreadable)
