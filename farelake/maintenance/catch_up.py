"""Incremental refresh that reprocesses only the months whose input files or zone names changed.

A daily full reload of years of history spends nearly all its time on unchanged months. Instead, each stage logs the
input version of every month it processes, and the next run handles only those whose version differs. Failed months are
not logged, so they are retried.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from farelake.catalog import query
from farelake.functions.columns import fingerprint, alias_columns
from farelake.maintenance.feed_merge import merge_feed
from farelake.maintenance.zone_refresh import refresh_zone_names
from farelake.months import DEFAULT_PERIOD, PICKUP_MONTH, Month, MonthColumns, in_months
from farelake.operators.summaries import MONTHLY
from farelake.plans.bronze import load_bronze
from farelake.plans.gold import publish_gold
from farelake.plans.outcomes import Stage, StageReport, Status
from farelake.plans.quality import AUDIT_DATE, validate_silver
from farelake.plans.silver import build_silver, build_scratch_silver
from farelake.schema import ZONE_NAMES
from farelake.sources.lake import Lake
from farelake.sources.landing import PARTITION_COLUMNS, LandingFolder
from farelake.sources.month_folders import find_month_folders
from farelake.sources.trip_data import TripData


def catch_up(
    lake: Lake,
    landing: LandingFolder,
    zones: DataFrame,
    months: Iterable[Month] = DEFAULT_PERIOD,
    run_date: date | None = None,
    *,
    all_or_nothing: bool = False,
) -> list[StageReport]:
    """Propagate new or changed landing files and zone lookup changes to gold, and return a report per stage run.

    A month with no landing file fails in bronze on every run. The first run on a lake processes every month but does
    not overwrite reissues or rollbacks; only a later file change does. A failed month does not block the others unless
    `all_or_nothing` is set: then, as in a full run, each stage starts only if every month passed the previous one.
    """
    months = list(months)
    landing_versions = dict.fromkeys(months) | get_month_versions(
        lake, landing.path, months, PARTITION_COLUMNS
    )
    logged_versions = _read_logged_versions(lake, "bronze")
    bronze = _reprocess_changed_months(
        lake,
        "bronze",
        landing_versions,
        partial(load_bronze, lake, landing, overrule=logged_versions),
    )
    if all_or_nothing and bronze.failures:
        return [bronze]
    silver = _refresh_silver(lake, zones, months)
    if not all_or_nothing:
        return [bronze, silver, refresh_gold(lake, months, run_date)]
    if silver.failures:
        return [bronze, silver]
    validation = validate_silver(lake, months, run_date)
    if validation.failures:
        return [bronze, silver, validation]
    silver_versions = get_month_versions(lake, lake.silver.path, months)
    return [
        bronze,
        silver,
        validation,
        _reprocess_changed_months(
            lake, "gold", silver_versions, partial(publish_gold, lake)
        ),
    ]


def refresh_gold(
    lake: Lake, months: Iterable[Month] = DEFAULT_PERIOD, run_date: date | None = None
) -> StageReport:
    """Validate the silver months changed by any job, and publish those that pass to gold."""

    def validate_and_publish(changed_months: Sequence[Month]) -> StageReport:
        validation = validate_silver(lake, changed_months, run_date, keep_others=True)
        gold = publish_gold(lake, validation.good_months)
        return StageReport(
            "gold",
            [*validation.failures, *gold.outcomes],
            {**validation.facts, **gold.facts},
        )

    return _reprocess_changed_months(
        lake,
        "gold",
        get_month_versions(lake, lake.silver.path, months),
        validate_and_publish,
    )


def get_month_versions(
    lake: Lake,
    root: str,
    months: Iterable[Month],
    month_columns: MonthColumns = PICKUP_MONTH,
) -> dict[Month, int]:
    """Hash the file paths, sizes and modification times for each of `months` found under `root`. No file is opened."""
    folders = find_month_folders(lake.files, root, month_columns)
    paths = [folders[month].path for month in months if month in folders]
    if not paths:
        return {}
    listing = lake.spark.read.load(paths, format="binaryFile", basePath=root)
    versions = listing.groupBy(*month_columns).agg(
        *alias_columns(version="bit_xor(xxhash64(path, length, modificationTime))")
    )
    return {Month(year, month): version for year, month, version in versions.collect()}


def _refresh_silver(
    lake: Lake, zones: DataFrame, months: Sequence[Month]
) -> StageReport:
    """Rebuild the months that changed in bronze, and update zone names in place in those built from a stale lookup."""
    lake.bronze.recover()
    lake.silver.recover()
    bronze_versions = get_month_versions(lake, lake.bronze.path, months)
    rebuild_report = _reprocess_changed_months(
        lake, "silver", bronze_versions, partial(build_silver, lake, zones)
    )

    zone_version = zones.selectExpr(
        f"coalesce(bit_xor({fingerprint('location_id', *ZONE_NAMES)}), 0)"
    ).first()[0]
    logged_versions = _read_logged_versions(lake, "zones")
    stale_months = [
        month
        for month in lake.silver.stored_months().keys() & months
        if logged_versions.get(month) != zone_version
    ]
    renamed_months = []
    if months_to_refresh := [
        month for month in stale_months if month not in rebuild_report.good_months
    ]:
        changes = (
            refresh_zone_names(lake, zones, months_to_refresh)
            .filter("changed_rows > 0")
            .collect()
        )
        renamed_months = sorted(
            str(Month(row.pickup_year, row.pickup_month)) for row in changes
        )
    _log_versions(lake, "zones", dict.fromkeys(stale_months, zone_version))
    return StageReport(
        "silver", rebuild_report.outcomes, {"renamed_months": renamed_months}
    )


def _reprocess_changed_months(
    lake: Lake, stage_name: str, versions: Mapping[Month, int | None], stage: Stage
) -> StageReport:
    logged = _read_logged_versions(lake, stage_name)
    changed_months = sorted(
        month
        for month, version in versions.items()
        if month not in logged or version != logged[month]
    )
    if not changed_months:
        return StageReport(stage_name, [])
    report = stage(changed_months)
    _log_versions(
        lake, stage_name, {month: versions[month] for month in report.good_months}
    )
    return report


def _read_logged_versions(lake: Lake, log_name: str) -> dict[Month, int | None]:
    logged = lake.files.read_latest_json(lake.version_logs, log_name).get(
        "versions", {}
    )
    return {Month.parse(month): version for month, version in logged.items()}


def _log_versions(
    lake: Lake, log_name: str, processed: Mapping[Month, int | None]
) -> None:
    if processed:
        versions = {
            str(month): version
            for month, version in sorted(
                {**_read_logged_versions(lake, log_name), **processed}.items()
            )
        }
        lake.files.write_dated_json(lake.version_logs, log_name, {"versions": versions})


@query
def gold_catch_up_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold, merge the feed into silver, and incrementally refresh the gold months that the merge changed."""
    data = TripData(spark, data_dir)
    lake = build_scratch_silver(data)

    def refresh() -> list[Month]:
        return (
            refresh_gold(lake, data.period, AUDIT_DATE)
            .raise_if_failed(tolerate=[Status.CHECKS_FAILED])
            .good_months
        )

    refresh()
    merge_feed(lake, data.table_in_utc("trip_feed"), data.zones(), data.period)
    refreshed_months = refresh()
    monthly_df = lake.gold(MONTHLY).read()
    return monthly_df.selectExpr(
        *PICKUP_MONTH,
        "total_trips",
        "total_revenue",
        f"{in_months(refreshed_months)} AS refreshed",
    )
