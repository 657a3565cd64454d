"""Conform and validate trip records received from a message feed."""

from pyspark.sql import DataFrame

from farelake.months import Period
from farelake.operators.cleaning import MEETS_RULES
from farelake.operators.conform import conform


def conform_messages(messages: DataFrame, *extra_exprs: str) -> DataFrame:
    """Conform messages to the silver schema, keeping message_id, received_at and `extra_exprs`."""
    return conform(
        messages,
        "message_id",
        "CAST(received_at AS timestamp) AS received_at",
        *extra_exprs,
    )


def is_valid_message(period: Period) -> str:
    """Return a SQL predicate matching conformed messages that pass the cleaning rules and have a pickup in `period`."""
    return f"({period.holds('pickup_datetime')} AND {MEETS_RULES})"
