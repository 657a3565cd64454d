"""Helpers for refunds, which repeat the original trip record with its amounts negated."""

from farelake.schema import TRIP_KEY

IS_REFUND = "(total_amount < 0)"
NEGATED_KEY_COLUMNS = ("fare_amount", "total_amount")


def charge_key() -> list[str]:
    """Return SQL expressions for a record's charge key: its own trip key or, for a refund, the original charge's key."""
    return [
        (
            f"IF({IS_REFUND}, -{name}, {name}) AS {name}"
            if name in NEGATED_KEY_COLUMNS
            else name
        )
        for name in TRIP_KEY
    ]
