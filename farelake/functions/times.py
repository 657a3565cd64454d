"""SQL expressions for durations and time buckets."""

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = SECONDS_PER_HOUR * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


def seconds_between(start: str, end: str) -> str:
    """Return the seconds from `start` to `end`, flooring each timestamp to the second first."""
    return f"(unix_seconds({end}) - unix_seconds({start}))"


def floor_div(value: str, width: int) -> str:
    """Floor-divide an integer by `width` to get its bucket index. Unlike DIV, this also rounds negative values down."""
    return f"(({value} - pmod({value}, {width})) DIV {width})"


def buckets_in_range(value: str, width: int, before: int, after: int) -> str:
    """Return an array of indices for the buckets of size `width` that overlap `[value - before, value + after]`."""
    return f"sequence({floor_div(f'({value} - {before})', width)}, {floor_div(f'({value} + {after})', width)})"


def date_of(timestamp: str) -> str:
    """Return the UTC date of a timestamp, using epoch arithmetic instead of a calendar conversion."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"


def hour_of(timestamp: str) -> str:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return f"int(pmod(unix_seconds({timestamp}), {SECONDS_PER_DAY}) DIV {SECONDS_PER_HOUR})"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour in UTC."""
    return f"timestamp_seconds({floor_div(f'unix_seconds({timestamp})', SECONDS_PER_HOUR)} * {SECONDS_PER_HOUR})"


PICKUP_DATE = date_of("pickup_datetime")
PICKUP_HOUR = hour_of("pickup_datetime")
IS_WEEKEND = f"(weekday({PICKUP_DATE}) >= 5)"

TRIP_SECONDS = seconds_between("pickup_datetime", "dropoff_datetime")

# Whole seconds never fall halfway between two hundredths of a minute, so the cheaper rint matches half-up rounding.
TRIP_MINUTES = f"(rint({TRIP_SECONDS} * 100 / 6e1) / 100)"
