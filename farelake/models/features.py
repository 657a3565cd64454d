"""Features shared by the models.

All features have low cardinality, so trips can be aggregated into weighted examples before fitting. The training set
then scales with the number of feature combinations rather than the number of trips.
"""

# Distances above this are meter faults and carry no information about the trip.
MAX_PLAUSIBLE_MILES = 100


def log_bin(value: str, lower: float, upper: float, bins_per_log_unit: int) -> str:
    """Return SQL that clamps `value` to [`lower`, `upper`] and rounds its natural log to the nearest bin."""
    return f"(rint(ln(least(greatest({value}, {lower}D), {upper}D)) * {bins_per_log_unit}) / {bins_per_log_unit})"
