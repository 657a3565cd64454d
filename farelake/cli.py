"""Command-line interface for a lake's pipeline stages, maintenance jobs, streams and reports, and for named queries.

Each stage attempts every month, prints its report as JSON, and exits with status 1 if any month failed.
"""

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getdoc

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from farelake.audits.agreement import reconcile_gold_with_silver
from farelake.audits.run_history import load_run_history
from farelake.catalog import all_queries
from farelake.maintenance.catch_up import catch_up
from farelake.maintenance.compaction import compact
from farelake.maintenance.feed_merge import merge_feed
from farelake.maintenance.quarantine import quarantine_rejects
from farelake.maintenance.reissues import apply_deliveries, evaluate_deliveries
from farelake.maintenance.rollback import roll_back, summarize_versions
from farelake.maintenance.strays import recover_misplaced_trips
from farelake.maintenance.zone_refresh import refresh_zone_names
from farelake.months import DEFAULT_PERIOD, Month, Period
from farelake.operators.zones import RepeatedZoneError
from farelake.plans.bronze import load_bronze, new_batch_id
from farelake.plans.drifted import load_conformed
from farelake.plans.full_run import FullRun
from farelake.plans.gold import publish_gold
from farelake.plans.outcomes import StageFailed, StageReport
from farelake.plans.partial_run import load_usable_months
from farelake.plans.quality import validate_silver
from farelake.plans.silver import build_silver
from farelake.plans.star_schema import publish_star
from farelake.schema import (
    FEED_TYPES,
    LANDING_TYPES,
    REISSUE_TYPES,
    with_utc_timestamps,
)
from farelake.session import scaled_shuffle_partitions
from farelake.sources.files import Files
from farelake.sources.lake import Lake
from farelake.sources.landing import LandingFolder, open_landing
from farelake.sources.monthly_table import FileLayout
from farelake.sources.zone_lists import read_zones
from farelake.stored_reports import STORED_REPORTS, build_stored_report
from farelake.streaming.bronze import start_bronze_stream, start_replacement_stream
from farelake.streaming.monitor import start_monitor_stream
from farelake.streaming.refunds import start_refund_stream
from farelake.streaming.runner import read_stream
from farelake.streaming.trips import start_daily_summary_stream, start_silver_stream
from farelake.streaming.zone_demand import start_spell_stream, start_window_stream

LakeCommand = Callable[[Lake, Namespace], None]

MESSAGE_TYPES = with_utc_timestamps(FEED_TYPES)

# Start function and input schema for each stream that takes a source and a period.
STREAMS = {
    "bronze": (start_bronze_stream, LANDING_TYPES),
    "month-replacement": (start_replacement_stream, REISSUE_TYPES),
    "daily-summary": (start_daily_summary_stream, MESSAGE_TYPES),
    "monitor": (start_monitor_stream, MESSAGE_TYPES),
    "demand-windows": (start_window_stream, MESSAGE_TYPES),
    "busy-spells": (start_spell_stream, MESSAGE_TYPES),
}

OPTIONS = {
    "stream": {"choices": STREAMS},
    "report": {
        "choices": STORED_REPORTS,
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--lake": {"required": True, "help": "root of the lake's tables and logs"},
    "--first": {
        "type": Month.parse,
        "default": DEFAULT_PERIOD.first,
        "help": "first month (default %(default)s)",
    },
    "--last": {
        "type": Month.parse,
        "default": DEFAULT_PERIOD.last,
        "help": "last month (default %(default)s)",
    },
    "--files-per-month": {
        "type": int,
        "default": FileLayout.files_per_month,
        "help": "default %(default)s",
    },
    "--max-rows-per-file": {
        "type": int,
        "help": "cut months into any number of files this large (default: off)",
    },
    "--landing": {
        "required": True,
        "help": "folder of year=YYYY/month=MM files, or a table of landed rows",
    },
    "--reissued": {
        "required": True,
        "help": "Parquet table of landed rows with delivered_at",
    },
    "--feed": {
        "required": True,
        "help": "Parquet table of raw rows with message_id and received_at",
    },
    "--zones": {
        "required": True,
        "help": "zone list, as a CSV file with a header or as Parquet",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "last day on which a pickup may lie (default today)",
    },
    "--run-id": {"help": "id of a stopped run to resume (default: start a new run)"},
    "--months-per-step": {
        "type": int,
        "help": "months that bronze and silver publish at a time (default all)",
    },
    "--overrule": {
        "action": "store_true",
        "help": "load the landed file even over a reissue or a restored version",
    },
    "--all-or-nothing": {
        "action": "store_true",
        "help": "start a stage only if every month passed the one before",
    },
    "--allow-missing": {
        "action": "store_true",
        "help": "take months that silver lacks for months without trips",
    },
    "--retry-delay": {
        "type": float,
        "default": 300,
        "help": "seconds before a retry (default %(default)s)",
    },
    "--source": {
        "required": True,
        "help": "folder in which the stream's Parquet files appear",
    },
    "--interval": {
        "help": "time between batches, such as '1 minute' (default: work off what has arrived, then end)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files that one batch takes (default all)",
    },
    "--output": {
        "help": "new folder for the result as Parquet (default: show its first rows)"
    },
}
COMMON_OPTIONS = ("--lake", "--files-per-month", "--max-rows-per-file")
PERIOD_OPTIONS = ("--first", "--last")
STREAM_OPTIONS = ("--source", "--interval", "--files-per-batch")


def bronze(lake: Lake, args: Namespace) -> None:
    """Load the landed files into bronze."""
    landing = open_landing(lake.spark, args.landing)
    months = list(_period(args))
    _finish_stage(
        load_bronze(lake, landing, months, overrule=months if args.overrule else ())
    )


def silver(lake: Lake, args: Namespace) -> None:
    """Build silver from the stored bronze table."""
    _finish_stage(build_silver(lake, read_zones(lake.spark, args.zones), _period(args)))


def quality(lake: Lake, args: Namespace) -> None:
    """Validate the stored silver table and write the report."""
    _finish_stage(validate_silver(lake, _period(args), args.run_date))


def gold(lake: Lake, args: Namespace) -> None:
    """Publish the three gold tables from the stored silver table."""
    _finish_stage(publish_gold(lake, _period(args)))


def run(lake: Lake, args: Namespace) -> None:
    """Run bronze, silver, the quality gate and gold, or resume a stopped run."""
    full_run = FullRun(
        lake,
        open_landing(lake.spark, args.landing),
        read_zones(lake.spark, args.zones),
        tuple(_period(args)),
        run_id=args.run_id or new_batch_id(),
        run_date=args.run_date,
        months_per_step=args.months_per_step,
        retry_delay_seconds=args.retry_delay,
    )
    print(f"to resume this run, pass --run-id {full_run.run_id}", file=sys.stderr)
    _print_json(
        {
            "run_id": full_run.run_id,
            "steps": [step.as_dict() for step in full_run.execute()],
        }
    )


def update(lake: Lake, args: Namespace) -> None:
    """Reprocess, from landing to gold, only the months whose files or zone names changed since the last update."""
    landing = LandingFolder(lake.spark, args.landing)
    zones = read_zones(lake.spark, args.zones)
    steps = catch_up(
        lake,
        landing,
        zones,
        _period(args),
        args.run_date,
        all_or_nothing=args.all_or_nothing,
    )
    _print_json({"steps": [step.as_dict() for step in steps]})
    for step in steps:
        step.raise_if_failed()


def conform(lake: Lake, args: Namespace) -> None:
    """Load landed files with schema drift into one conformed table, without cleaning them."""
    _finish_stage(
        load_conformed(lake, open_landing(lake.spark, args.landing), _period(args))
    )


def load_usable(lake: Lake, args: Namespace) -> None:
    """Load every usable month into bronze and silver, even if other months fail."""
    landing = open_landing(lake.spark, args.landing)
    zones = read_zones(lake.spark, args.zones)
    _finish_stage(load_usable_months(lake, landing, zones, _period(args)))


def reissue(lake: Lake, args: Namespace) -> None:
    """Rebuild bronze through gold for the months whose files were reissued."""
    reissued = lake.spark.read.parquet(args.reissued)
    zones = read_zones(lake.spark, args.zones)
    _print_changed_months(
        apply_deliveries(
            lake, reissued, zones, evaluate_deliveries(reissued, _period(args))
        )
    )


def rollback(lake: Lake, args: Namespace) -> None:
    """Roll back months that fail validation to their last good version, and publish gold if all months then pass."""
    _print_changed_months(roll_back(lake, _period(args), args.run_date))
    validate_silver(lake, _period(args), args.run_date).raise_if_failed()
    publish_gold(lake, _period(args)).raise_if_failed()


def versions(lake: Lake, args: Namespace) -> None:
    """List the stored versions of each month."""
    _write_or_show(summarize_versions(lake, _period(args), args.run_date), args.output)


def history(lake: Lake, args: Namespace) -> None:
    """Load all validation reports and gold logs into the history table."""
    _write_or_show(load_run_history(lake), args.output)


def warehouse(lake: Lake, args: Namespace) -> None:
    """Publish silver as a star schema: trip facts with date, zone and code dimensions."""
    _finish_stage(publish_star(lake, read_zones(lake.spark, args.zones), _period(args)))


def merge(lake: Lake, args: Namespace) -> None:
    """Merge new and corrected trip messages into silver."""
    feed = lake.spark.read.parquet(args.feed)
    zones = read_zones(lake.spark, args.zones)
    _print_changed_months(merge_feed(lake, feed, zones, _period(args)))


def strays(lake: Lake, args: Namespace) -> None:
    """Backfill silver with trips that landed in another month's file."""
    landing = open_landing(lake.spark, args.landing)
    zones = read_zones(lake.spark, args.zones)
    _print_json(
        [
            row.asDict()
            for row in recover_misplaced_trips(
                lake, landing, zones, _period(args)
            ).collect()
        ]
    )


def quarantine(lake: Lake, args: Namespace) -> None:
    """Quarantine the landed rows excluded from silver, along with their rejection reasons."""
    counts = quarantine_rejects(
        lake, open_landing(lake.spark, args.landing), _period(args)
    )
    _print_json(
        {
            "rejected_rows": {
                str(month): count for month, count in sorted(counts.items())
            }
        }
    )


def rename_zones(lake: Lake, args: Namespace) -> None:
    """Refresh the zone names in the stored silver table from a new zone lookup."""
    _print_json(
        [
            row.asDict()
            for row in refresh_zone_names(
                lake, read_zones(lake.spark, args.zones)
            ).collect()
        ]
    )


def compact_silver(lake: Lake, _args: Namespace) -> None:
    """Compact the monthly silver partitions that have too many files."""
    _print_changed_months(compact(lake.silver))


def audit_gold(lake: Lake, args: Namespace) -> None:
    """List the gold months that are out of sync with the current silver table."""
    mismatched_months = reconcile_gold_with_silver(lake, _period(args)).filter(
        "stale_rows + missing_rows + surplus_rows > 0"
    )
    _print_json([row.asDict() for row in sorted(mismatched_months.collect())])


def stream(lake: Lake, args: Namespace) -> None:
    """Run the selected stream, resuming from its checkpoint."""
    start_stream, column_types = STREAMS[args.stream]
    source = read_stream(lake.spark, args.source, column_types, args.files_per_batch)
    start_stream(lake, source, _period(args), args.interval).awaitTermination()


def stream_silver(lake: Lake, args: Namespace) -> None:
    """Stream trip messages into silver, resuming from the checkpoint."""
    feed = read_stream(lake.spark, args.source, MESSAGE_TYPES, args.files_per_batch)
    start_silver_stream(
        lake, feed, read_zones(lake.spark, args.zones), _period(args), args.interval
    ).awaitTermination()


def stream_refunds(lake: Lake, args: Namespace) -> None:
    """Stream trip messages into the table of refunds and their matching charges, resuming from the checkpoint."""
    feed = read_stream(lake.spark, args.source, MESSAGE_TYPES, args.files_per_batch)
    start_refund_stream(lake, feed, args.interval).awaitTermination()


def report(lake: Lake, args: Namespace) -> None:
    """Run a report on the stored silver table."""
    zones = read_zones(lake.spark, args.zones)
    period = _period(args)
    with scaled_shuffle_partitions(lake.spark, lake.silver.stored_bytes(list(period))):
        _write_or_show(
            build_stored_report(
                args.report, lake, zones, period, allow_missing=args.allow_missing
            ),
            args.output,
        )


LAKE_COMMANDS: dict[LakeCommand, tuple[str, ...]] = {
    bronze: ("--landing", "--overrule", *PERIOD_OPTIONS),
    silver: ("--zones", *PERIOD_OPTIONS),
    quality: ("--run-date", *PERIOD_OPTIONS),
    gold: PERIOD_OPTIONS,
    run: (
        "--landing",
        "--zones",
        "--run-date",
        "--run-id",
        "--months-per-step",
        "--retry-delay",
        *PERIOD_OPTIONS,
    ),
    update: ("--landing", "--zones", "--run-date", "--all-or-nothing", *PERIOD_OPTIONS),
    conform: ("--landing", *PERIOD_OPTIONS),
    load_usable: ("--landing", "--zones", *PERIOD_OPTIONS),
    reissue: ("--reissued", "--zones", *PERIOD_OPTIONS),
    rollback: ("--run-date", *PERIOD_OPTIONS),
    versions: ("--run-date", "--output", *PERIOD_OPTIONS),
    history: ("--output",),
    warehouse: ("--zones", *PERIOD_OPTIONS),
    merge: ("--feed", "--zones", *PERIOD_OPTIONS),
    strays: ("--landing", "--zones", *PERIOD_OPTIONS),
    quarantine: ("--landing", *PERIOD_OPTIONS),
    rename_zones: ("--zones",),
    compact_silver: (),
    audit_gold: PERIOD_OPTIONS,
    stream: ("stream", *STREAM_OPTIONS, *PERIOD_OPTIONS),
    stream_silver: ("--zones", *STREAM_OPTIONS, *PERIOD_OPTIONS),
    stream_refunds: STREAM_OPTIONS,
    report: ("report", "--zones", "--allow-missing", "--output", *PERIOD_OPTIONS),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command, options in LAKE_COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=getdoc(command)
        )
        subparser.set_defaults(lake_command=command)
        for option in (*COMMON_OPTIONS, *options):
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("list", help="List the named queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of source tables."
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of the source tables"
    )
    query_parser.add_argument("--output", **OPTIONS["--output"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status. Cluster configuration comes from spark-submit or spark-defaults."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {getdoc(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("farelake").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"farelake {args.command}").getOrCreate()
    try:
        if args.command == "query":
            with scaled_shuffle_partitions(spark, Files(spark).size(args.data)):
                _write_or_show(all_queries()[args.name](spark, args.data), args.output)
        else:
            args.lake_command(
                Lake(
                    spark,
                    args.lake,
                    FileLayout(args.files_per_month, args.max_rows_per_file),
                ),
                args,
            )
    except (StageFailed, RepeatedZoneError, StreamingQueryException) as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _period(args: Namespace) -> Period:
    return Period(args.first, args.last)


def _print_json(payload: object) -> None:
    print(json.dumps(payload, indent=2))


def _print_changed_months(months: Sequence[Month]) -> None:
    _print_json({"changed_months": [str(month) for month in months]})


def _finish_stage(stage_report: StageReport) -> None:
    _print_json(stage_report.as_dict())
    stage_report.raise_if_failed()
