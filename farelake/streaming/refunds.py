"""Match each refund in the feed to the charge it reverses, regardless of processing order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farelake.catalog import query
from farelake.functions.columns import alias_columns
from farelake.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    floor_div,
    seconds_between,
)
from farelake.months import RECEIVED_MONTH
from farelake.operators.joins import prefilter_by_keys
from farelake.operators.messages import conform_messages
from farelake.operators.refunds import IS_REFUND, charge_key
from farelake.operators.running import with_running_aggregate
from farelake.schema import TRIP_KEY, TRIP_TYPES, to_ddl
from farelake.sources.lake import Lake
from farelake.sources.monthly_table import MonthlyTable
from farelake.sources.trip_data import TripData
from farelake.streaming.runner import cached, read_feed_stream, start_foreach_batch
from farelake.streaming.sinks import insert_new, upsert
from farelake.streaming.spans import TimeSpan

# A refund can reverse a charge received up to this many microseconds before it.
MATCH_WINDOW_MICROS = MICROS_PER_DAY

MATCH_TYPES = {
    "refund_message_id": "bigint",
    "refund_amount": "double",
    "charge_message_id": "bigint",
    "lag_seconds": "bigint",
}
RECEIPT_TYPES = {"received_at": "timestamp"} | dict.fromkeys(RECEIVED_MONTH, "int")

IS_CHARGE = " AND ".join(
    [
        "total_amount > 0",
        *(f"{name} IS NOT NULL" for name in TRIP_KEY if name != "vendor_id"),
    ]
)


def refund_table(lake: Lake) -> MonthlyTable:
    column_types = MATCH_TYPES | RECEIPT_TYPES
    return lake.table(
        "streams/refunds/matches",
        column_types,
        month_columns=RECEIVED_MONTH,
        key=("refund_message_id",),
    )


def extract_charges_and_refunds(feed: DataFrame) -> DataFrame:
    """Return the feed's refunds and candidate charges, with their join key in the `charge` column."""
    key_expr = f"struct({', '.join(charge_key())})"
    messages = conform_messages(feed).filter(f"{IS_REFUND} OR {IS_CHARGE}")
    return messages.select(
        "message_id",
        "received_at",
        *alias_columns(is_refund=IS_REFUND, charge=key_expr),
    )


def match_refunds(refunds: DataFrame, charges: DataFrame) -> DataFrame:
    """Return each refund with the earliest matching charge received in the preceding 24 hours, or nulls if none.

    Both sides may contain many duplicates, so a direct many-to-many join is avoided. Instead, each refund adds a marker
    to the charge timeline at the start of its lookback window and takes the first charge at or after that marker.
    """
    refund_windows = refunds.selectExpr(
        "*", f"unix_micros(received_at) - {MATCH_WINDOW_MICROS} AS instant"
    )
    timeline = (
        charges.selectExpr(
            "charge", "unix_micros(received_at) AS instant", "message_id AS charge_id"
        )
        .unionByName(
            refund_windows.select("charge", "instant"), allowMissingColumns=True
        )
        .groupBy("charge", "instant")
        .agg(
            *alias_columns(first_id="min(charge_id)", is_mark="any(charge_id IS NULL)")
        )
    )
    charge_event = "IF(first_id IS NULL, NULL, struct(timestamp_micros(instant) AS received_at, first_id AS message_id))"
    minute_bucket = floor_div("instant", MICROS_PER_MINUTE)
    next_charges = (
        with_running_aggregate(
            timeline,
            "min",
            charge_event,
            keys=["charge"],
            order="instant",
            bucket=minute_bucket,
            descending=True,
        )
        .filter("is_mark")
        .select("charge", "instant", "running")
    )
    return (
        refund_windows.join(next_charges, ["charge", "instant"])
        .selectExpr(
            "*", "IF(running.received_at <= received_at, running, NULL) AS match"
        )
        .selectExpr(
            "message_id AS refund_message_id",
            "charge.total_amount AS refund_amount",
            "match.message_id AS charge_message_id",
            f"{seconds_between('match.received_at', 'received_at')} AS lag_seconds",
            "received_at",
        )
    )


def start_refund_stream(
    lake: Lake, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Write each refund immediately, matched or not, and update it if a later micro-batch has a better match."""
    key_type = f"struct<{to_ddl({name: TRIP_TYPES[name] for name in TRIP_KEY})}>"
    column_types = {
        "message_id": "bigint",
        "is_refund": "boolean",
        "charge": key_type,
    } | RECEIPT_TYPES
    payments_table = lake.table(
        "streams/refunds/payments",
        column_types,
        month_columns=RECEIVED_MONTH,
        key=("message_id",),
        order=("received_at",),
    )

    def process_batch(batch_df: DataFrame) -> None:
        if not (span := TimeSpan.of(batch_df, "received_at")):
            return
        insert_new(payments_table, batch_df, "received_at", span)
        affected_span = span.widened(after=MATCH_WINDOW_MICROS)
        stored_refunds = affected_span.read(payments_table, "received_at").filter(
            "is_refund"
        )
        stored_charges = (
            affected_span.widened(before=MATCH_WINDOW_MICROS)
            .read(payments_table, "received_at")
            .filter("NOT is_refund")
        )
        with cached(
            prefilter_by_keys(stored_refunds, batch_df, ["charge"], span.rows)
        ) as refunds:
            charges = prefilter_by_keys(
                stored_charges, refunds, ["charge"], refunds.count()
            )
            upsert(refund_table(lake), match_refunds(refunds, charges), "received_at")

    return start_foreach_batch(
        extract_charges_and_refunds(feed), lake, "refunds", interval, process_batch
    )


@query
def stream_refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed and return each refund with its matching charge from the preceding 24 hours, if any."""
    lake = Lake.scratch(spark)
    start_refund_stream(
        lake, read_feed_stream(TripData(spark, data_dir))
    ).awaitTermination()
    return refund_table(lake).read().select(*MATCH_TYPES)
