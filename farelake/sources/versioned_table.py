"""A month-partitioned table that exposes only fully written files and retains previous versions of each partition.

Spark writes to a sibling directory, `<table>_staging`. When the write completes, a manifest of moves is saved and then
applied. This publishes the files without rewriting them, and lets a later job finish the moves after an interruption.

A replaced partition is archived in `<table>_history`, from which it can be restored. The library never deletes
archived versions; they are safe to remove once they are no longer needed for rollback.
"""

import threading
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from farelake.months import Month
from farelake.schema import to_ddl
from farelake.sources.month_folders import DATA_FILE_GLOB
from farelake.sources.monthly_table import (
    METADATA_FILE,
    PreWriteTransform,
    MonthlyTable,
    MonthSizes,
    MetadataByMonth,
)

# Writes may run in concurrent threads. Without this lock, one could mistake another's moves for an interrupted job's.
_PUBLISH_LOCK = threading.Lock()

CODEC_SETTING = "spark.sql.parquet.compression.codec"


class Version(NamedTuple):
    """One version of a month partition. The version number comes from the partition metadata and defaults to 1."""

    month: Month
    number: int
    path: str
    in_force: bool


class Move(NamedTuple):
    source: str
    target: str
    displaced_to: str | None = None


@dataclass(frozen=True)
class VersionedTable(MonthlyTable):
    @property
    def history(self) -> str:
        return f"{self.path}_history"

    def replace(
        self,
        df: DataFrame,
        sizes: MonthSizes,
        finish: PreWriteTransform | None = None,
        notes: MetadataByMonth | None = None,
        store_empty: bool = True,
        *,
        in_place: bool = False,
    ) -> list[Month]:
        """Overwrite the months in `sizes` with `df`, which may read from this table, and return the months replaced.

        A month with no rows is written empty, or left unchanged if `store_empty` is false. `notes` sets the partition
        metadata; by default the existing metadata is preserved. With `in_place` or a layout that sets
        `max_rows_per_file`, each task writes its own rows without repartitioning.
        """
        self.recover()
        if not sizes:
            return []
        output_df = self.as_written(
            df, sizes, finish, in_place or bool(self.layout.max_rows_per_file)
        )
        with self._staged(output_df) as staged:
            nonempty_months = staged.stored_months()
            months = sorted(sizes if store_empty else nonempty_months)
            staged._store_empty(
                output_df, [month for month in months if month not in nonempty_months]
            )
            staged._store_notes(self.notes() if notes is None else notes, months)
            self._publish(
                self._displacing({month: staged.month_path(month) for month in months})
            )
        return months

    def append(self, df: DataFrame, sizes: MonthSizes, once: str | None = None) -> None:
        """Append `df` to the months in `sizes` as new files. `once` is an idempotency key: repeat calls are skipped."""
        self.recover()
        if not sizes or once and self.files.exists(f"{self.staging}/done/{once}.json"):
            return
        with self._staged(self.as_written(df, sizes)) as staged:
            relative_paths = [
                "/".join(file.split("/")[-3:])
                for file in self.files.glob(f"{staged.path}/*=*/*=*/{DATA_FILE_GLOB}")
            ]
            self._publish(
                [
                    Move(f"{staged.path}/{path}", f"{self.path}/{path}")
                    for path in relative_paths
                ],
                once,
            )

    def restore(self, versions: Iterable[Version]) -> None:
        """Restore archived versions without rewriting their files, and archive the versions they replace."""
        self._publish(
            self._displacing(
                {
                    version.month: version.path
                    for version in versions
                    if not version.in_force
                }
            )
        )

    def recover(self) -> None:
        """Finish publishing writes left pending by an earlier job. Call this before reading rows to update them."""
        with _PUBLISH_LOCK:
            super().recover()
            for manifest_path in self._pending_moves():
                self._carry_out(
                    [
                        Move(*move)
                        for move in self.files.read_json(manifest_path)["moves"]
                    ]
                )
                self.files.move(
                    manifest_path,
                    f"{self.staging}/done/{manifest_path.rpartition('/')[2]}",
                )

    def is_settled(self) -> bool:
        return super().is_settled() and not self._pending_moves()

    def numbers_in_force(self) -> dict[Month, int]:
        metadata = self.notes()
        return {
            month: metadata.get(month, {}).get("version", 1)
            for month in self.stored_months()
        }

    def versions(self, months: Collection[Month]) -> list[Version]:
        """Return all versions of `months`, sorted by month and version number.

        If a version has several copies, prefer the current one, then the most recently archived.
        """
        copies = {}
        for path in self.files.glob(f"{self.history}/*=*/*=*/version=*/retired=*"):
            year, month, number = (
                int(segment.partition("=")[2]) for segment in path.split("/")[-4:-1]
            )
            copies[Month(year, month), number] = (path, False)
        for month, number in self.numbers_in_force().items():
            copies[month, number] = (self.month_path(month), True)
        return sorted(
            Version(month, number, *copy)
            for (month, number), copy in copies.items()
            if month in months
        )

    def note_of(self, version: Version) -> dict:
        path = f"{version.path}/{METADATA_FILE}"
        return self.files.read_json(path) if self.files.exists(path) else {}

    def read_versions(self, versions: Collection[Version]) -> DataFrame:
        """Read `versions` with the table's declared schema plus a `version` column."""
        dfs = [self.read(()).withColumn("version", F.lit(0))]
        for number in {version.number for version in versions if version.in_force}:
            months = [
                version.month
                for version in versions
                if version.in_force and version.number == number
            ]
            dfs.append(self.read(months).withColumn("version", F.lit(number)))
        if archived_paths := [
            version.path for version in versions if not version.in_force
        ]:
            reader = self.spark.read.schema(
                f"{to_ddl(self.types)}, version int"
            ).option("basePath", self.history)
            dfs.append(
                reader.parquet(*archived_paths).selectExpr(*self.types, "version")
            )
        return reduce(DataFrame.unionByName, dfs)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that uses zstd unless the session sets a codec, to offset the cost of retaining versions."""
        return (
            super()
            ._writer(df)
            .option("compression", self.spark.conf.get(CODEC_SETTING, None) or "zstd")
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[MonthlyTable]:
        """Write `df` to a staging table and yield it. Delete it afterwards, unless its moves may still be pending."""
        staged = replace(self, path=f"{self.staging}/{uuid.uuid4().hex}")
        try:
            self._writer(df).parquet(staged.path)
        except Exception:
            self.files.discard(staged.path)
            raise
        yield staged
        self.files.discard(staged.path)

    def _displacing(self, sources: dict[Month, str]) -> list[Move]:
        versions = self.numbers_in_force()
        history = replace(self, path=self.history)
        retired_dir = f"retired={datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
        return [
            Move(
                source,
                self.month_path(month),
                f"{history.month_path(month)}/version={versions.get(month, 1)}/{retired_dir}",
            )
            for month, source in sources.items()
        ]

    def _publish(self, moves: Sequence[Move], once: str | None = None) -> None:
        manifest_path = f"{self.staging}/pending/{once or uuid.uuid4().hex}.json"
        with _PUBLISH_LOCK:
            self.files.write_json(manifest_path, {"moves": moves})
            self._carry_out(moves)
            if once:
                self.files.move(manifest_path, f"{self.staging}/done/{once}.json")
            else:
                self.files.discard(manifest_path)

    def _carry_out(self, moves: Iterable[Move]) -> None:
        """Apply `moves`, skipping any that have already completed."""
        for source, target, archive_path in moves:
            if self.files.exists(source):
                if archive_path and self.files.exists(target):
                    self.files.move(target, archive_path)
                self.files.move(source, target)

    def _pending_moves(self) -> list[str]:
        return self.files.glob(f"{self.staging}/pending/*.json")
