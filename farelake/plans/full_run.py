"""Run the four pipeline stages in order, checkpointing progress so that an interrupted run can be resumed."""

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.months import DEFAULT_PERIOD, PICKUP_MONTH, Month
from farelake.operators.joins import left_join_all
from farelake.operators.summaries import DAILY, MONTHLY
from farelake.plans.bronze import load_bronze, new_batch_id
from farelake.plans.gold import publish_gold
from farelake.plans.outcomes import (
    NO_DATA,
    MonthOutcome,
    Stage,
    StageFailed,
    StageReport,
    Status,
)
from farelake.plans.quality import AUDIT_DATE, read_quality_summary, validate_silver
from farelake.plans.silver import build_silver
from farelake.session import month_frame
from farelake.sources.lake import Lake
from farelake.sources.landing import Landing
from farelake.sources.month_folders import SPARK_ERRORS, summarize_error
from farelake.sources.trip_data import TripData

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FullRun:
    """A run of bronze, silver, the quality gate and gold. A stage starts only if all months passed the previous one.

    Reusing an earlier `run_id` resumes that run, skipping the months each stage has already completed. The run ID is
    also the bronze batch ID. Bronze and silver publish `months_per_step` months at a time (all at once by default);
    smaller steps limit shuffle storage and the work lost on interruption. Months that hold a reissued file or a
    restored version are not overwritten from the landing zone.
    """

    lake: Lake
    landing: Landing
    zones: DataFrame
    months: Sequence[Month] = tuple(DEFAULT_PERIOD)
    run_id: str = field(default_factory=new_batch_id)
    run_date: date | None = None
    months_per_step: int | None = None
    retries: int = 2
    retry_delay_seconds: float = 0

    def execute(self) -> list[StageReport]:
        """Run all pending steps and return their reports. Raises StageFailed if a stage exhausts its retries."""
        return self.load() + self.publish()

    def load(self) -> list[StageReport]:
        """Run the bronze and silver stages."""
        lake, step_size = self.lake, self.months_per_step
        bronze_reports = self._finish(
            "bronze",
            lambda months: load_bronze(lake, self.landing, months, self.run_id),
            step_size,
        )
        return bronze_reports + self._finish(
            "silver", lambda months: build_silver(lake, self.zones, months), step_size
        )

    def publish(self) -> list[StageReport]:
        """Run the quality gate, which always validates all months, then publish gold if it passes."""
        quality_reports = self._finish(
            "quality", lambda _: validate_silver(self.lake, self.months, self.run_date)
        )
        return quality_reports + self._finish(
            "gold", lambda months: publish_gold(self.lake, months)
        )

    def logged_steps(self, stage: str) -> list[dict]:
        """Return the step reports logged for `stage` in this run, oldest first."""
        files = self.lake.files
        return [
            files.read_json(path)
            for path in files.glob(f"{self._log_folder}/{stage}_*.json")
        ]

    def pending_months(self, stage: str) -> list[Month]:
        finished_months = {
            month
            for step in self.logged_steps(stage)
            for month in step["finished_months"]
        }
        return [month for month in self.months if str(month) not in finished_months]

    @property
    def _log_folder(self) -> str:
        return f"{self.lake.run_logs}/{self.run_id}"

    def _finish(
        self, name: str, stage: Stage, months_per_step: int | None = None
    ) -> list[StageReport]:
        reports = []
        for attempt in range(1 + self.retries):
            if attempt:
                time.sleep(self.retry_delay_seconds)
            pending = self.pending_months(name)
            step_size = months_per_step or len(pending) or 1
            step_reports = [
                self._step(name, stage, pending[start : start + step_size])
                for start in range(0, len(pending), step_size)
            ]
            reports += step_reports
            failures = [
                outcome for report in step_reports for outcome in report.failures
            ]
            if not failures:
                return reports
        raise StageFailed(StageReport(name, failures, step_reports[-1].facts))

    def _step(self, name: str, stage: Stage, months: Sequence[Month]) -> StageReport:
        try:
            report = stage(months)
        except SPARK_ERRORS as error:
            report = StageReport(
                name,
                [
                    MonthOutcome(month, Status.ERROR, summarize_error(error))
                    for month in months
                ],
            )
        log_entry = {
            **report.as_dict(),
            "finished_months": [str(month) for month in report.good_months],
        }
        self.lake.files.write_dated_json(self._log_folder, name, log_entry)
        log.info(
            "%s finished %d of %d months", name, len(report.good_months), len(months)
        )
        return report


def summarize_run(run: FullRun) -> DataFrame:
    """Summarize each stage's stored output, one row per month. Columns are null for stages that never ran."""
    lake = run.lake

    def count_monthly_rows(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(*PICKUP_MONTH).agg(
            *alias_columns(**{count_column: "count(*)"})
        )

    def build_count_expr(stage: str, count_column: str) -> str:
        return (
            f"coalesce({count_column}, 0) AS {count_column}"
            if run.logged_steps(stage)
            else f"CAST(NULL AS bigint) AS {count_column}"
        )

    quality_columns = alias_columns(
        pickup_year="int(year)", pickup_month="int(month)", quality_status="status"
    )
    stage_metrics = [
        count_monthly_rows(lake.bronze.read(), "bronze_rows"),
        count_monthly_rows(lake.silver.read(), "silver_rows"),
        read_quality_summary(lake).select(quality_columns),
        count_monthly_rows(lake.gold(DAILY).read(), "daily_rows"),
        lake.gold(MONTHLY).read().select(*PICKUP_MONTH, "total_revenue"),
    ]
    return left_join_all(
        month_frame(lake.spark, run.months), stage_metrics, PICKUP_MONTH
    ).selectExpr(
        *PICKUP_MONTH,
        build_count_expr("bronze", "bronze_rows"),
        build_count_expr("silver", "silver_rows"),
        "quality_status",
        build_count_expr("gold", "daily_rows"),
        "total_revenue",
    )


@query
def landing_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four stages in a new lake and return a monthly summary of each stage's output."""
    data = TripData(spark, data_dir)
    run = FullRun(
        Lake.scratch(spark), data.landing(), data.zones(), run_date=AUDIT_DATE
    )
    try:
        run.execute()
    except StageFailed as error:
        error.report.raise_if_failed(tolerate=(*NO_DATA, Status.CHECKS_FAILED))
    return summarize_run(run)
