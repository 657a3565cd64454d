"""Peer-group anomaly scoring, to detect meter faults and fraud that pass rule-based validation.

Each signal is on a log scale and is compared with the other trips in its peer group. Leave-one-out statistics prevent
an outlier from masking itself by skewing the group's mean and standard deviation.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.catalog import query
from farelake.functions.columns import fingerprint, alias_columns, explode_records, text
from farelake.functions.times import IS_WEEKEND, PICKUP_HOUR
from farelake.operators.joins import materialize_lookup
from farelake.operators.zones import prepare_zone_lookup, with_pickup_names
from farelake.schema import ROUTE, TRIP_KEY
from farelake.sources.trip_data import TripData


class Signal(NamedTuple):
    value: str
    peers: tuple[str, ...]


SIGNALS = {
    "distance": Signal("ln(trip_distance)", ROUTE),
    "duration": Signal("ln(trip_duration_minutes)", ROUTE),
    "fare": Signal("log1p(fare_amount)", (*ROUTE, "pickup_year")),
    "speed": Signal(
        "ln(trip_distance) - ln(trip_duration_minutes)",
        ("pickup_borough", IS_WEEKEND, PICKUP_HOUR),
    ),
    "price": Signal(
        "log1p(fare_amount)", ("pickup_year", "rint(8 * ln(trip_distance))")
    ),
    "charges": Signal(
        "log1p(total_amount) - log1p(fare_amount)",
        ("pickup_borough", "rint(2 * log1p(fare_amount))"),
    ),
}

# Pseudo-count and standard deviation of the variance prior, which keeps small groups from giving overconfident scores.
PRIOR_PEERS = 3
PRIOR_SPREAD = 0.4


def score_anomalies(trips: DataFrame) -> DataFrame:
    """Return each trip's studentized residuals, their L2 norm and the dominant signal. Requires zone names."""
    signals = explode_records(
        {"peers": _peer_group_id(name), "value": signal.value}
        for name, signal in SIGNALS.items()
    )
    peer_stats = materialize_lookup(
        trips.select(signals)
        .groupBy("peers")
        .agg(
            *alias_columns(
                stats="struct(count(*) AS size, avg(value) AS mean, var_pop(value) AS variance)"
            )
        )
    )
    scored = trips
    for name, signal in SIGNALS.items():
        scored = (
            scored.join(
                peer_stats.toDF(f"{name}_peers", "stats"),
                F.expr(f"{name}_peers = {_peer_group_id(name)}"),
            )
            .withColumn("offset", F.expr(f"{signal.value} - stats.mean"))
            .withColumn(
                f"{name}_deviation",
                F.expr(_studentized_residual("offset", "stats.size", "stats.variance")),
            )
            .drop(f"{name}_peers", "stats", "offset")
        )
    deviations = {name: f"{name}_deviation" for name in SIGNALS}
    magnitudes = ", ".join(
        f"struct(abs({column}) AS size, {text(name)} AS name)"
        for name, column in deviations.items()
    )
    return scored.selectExpr(
        *TRIP_KEY,
        f"sqrt({' + '.join(f'{column} * {column}' for column in deviations.values())}) AS anomaly_score",
        f"greatest({magnitudes}).name AS main_signal",
        *deviations.values(),
    )


def _peer_group_id(signal_name: str) -> str:
    return fingerprint(text(signal_name), *SIGNALS[signal_name].peers)


def _studentized_residual(residual: str, group_size: str, variance: str) -> str:
    """Return SQL for the externally studentized residual, given the raw `residual` from the full group's mean."""
    scaled = f"({residual} * sqrt({group_size} / ({group_size} - 1)))"
    peer_sum_squares = f"greatest({group_size} * {variance} - {scaled} * {scaled}, 0)"
    stddev = f"sqrt(({peer_sum_squares} + {PRIOR_PEERS * PRIOR_SPREAD**2}D) / ({group_size} - 2 + {PRIOR_PEERS}))"
    return f"IF({group_size} > 1, {scaled} / {stddev}, 0)"


@query
def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every clean trip from its route, time, distance, duration and charges."""
    data = TripData(spark, data_dir)
    return score_anomalies(
        with_pickup_names(data.trips(), prepare_zone_lookup(data.zones()))
    )
