"""Data lake directory layout: table and report locations under the root path."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from farelake.operators.cleaning import SORTABLE_KEY
from farelake.operators.summaries import Summary
from farelake.schema import BRONZE_TYPES, SILVER_TYPES
from farelake.session import configure, scratch_path
from farelake.sources.files import Files
from farelake.sources.monthly_table import FileLayout, MonthlyTable
from farelake.sources.versioned_table import VersionedTable


class Lake:
    """The data lake tables under `root`, which may be any path or URI that Spark can write to."""

    def __init__(
        self, spark: SparkSession, root: str, layout: FileLayout = FileLayout()
    ) -> None:
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.layout = layout
        self.files = Files(spark)
        self.bronze = VersionedTable(
            spark, f"{self.root}/bronze/trips", BRONZE_TYPES, layout=layout
        )
        self.silver = VersionedTable(
            spark,
            f"{self.root}/silver/trips",
            SILVER_TYPES,
            key=SORTABLE_KEY,
            order=SORTABLE_KEY[:1],
            layout=layout,
        )
        self.quality_reports = f"{self.root}/quality/reports"
        self.quality_summary = f"{self.root}/quality/summary"
        self.quality_history = f"{self.root}/quality/history"
        self.zone_releases = f"{self.root}/zones/releases"
        self.zone_history = f"{self.root}/zones/history"
        self.gold_logs = f"{self.root}/logs/gold"
        self.run_logs = f"{self.root}/logs/runs"
        self.delivery_logs = f"{self.root}/logs/deliveries"
        self.version_logs = f"{self.root}/logs/versions"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the session's shared scratch directory."""
        return cls(spark, scratch_path(spark, "lake"))

    def table(
        self, name: str, column_types: Mapping[str, str], **options
    ) -> MonthlyTable:
        """Return the monthly table at `<root>/<name>`, passing `options` to `MonthlyTable`."""
        return MonthlyTable(
            self.spark,
            f"{self.root}/{name}",
            column_types,
            **{"layout": self.layout, **options},
        )

    def gold(self, summary: Summary) -> MonthlyTable:
        return self.table(
            f"gold/{summary.name}", summary.types, layout=FileLayout(files_per_month=1)
        )

    def stream_checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"
