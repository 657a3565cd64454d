"""Null-safe joins and size-aware broadcast helpers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from farelake.session import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Upper bound on the size of one 64-bit key in a broadcast hash table.
BYTES_PER_HASH = 64


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def left_join_all(
    rows: DataFrame, right_dfs: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join `rows` with each of `right_dfs` on `keys`."""
    for right_df in right_dfs:
        rows = rows.join(right_df, list(keys), "left")
    return rows


def prefilter_by_keys(
    stored: DataFrame, lookup_df: DataFrame, keys: Sequence[str], max_lookup_rows: int
) -> DataFrame:
    """Drop rows of `stored` that cannot match `lookup_df`, to reduce the shuffle when the two are joined.

    Broadcasts the join key hashes if `max_lookup_rows` of them fit the limit; otherwise returns `stored` unfiltered.
    """
    if max_lookup_rows * BYTES_PER_HASH > BROADCAST_LIMIT_BYTES:
        return stored
    key_hashes = F.broadcast(lookup_df.select(F.xxhash64(*keys).alias("_wanted")))
    return stored.join(key_hashes, F.xxhash64(*keys) == F.col("_wanted"), "left_semi")


def size_in_bytes(schema: StructType) -> str:
    """Return a SQL aggregate estimating the in-memory size of rows with `schema`, including variable-length values."""
    return f"coalesce(sum({' + '.join(_value_size_sql(field.name, field.dataType) for field in schema)}), 0)"


def broadcast_if_small(rows: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to `rows` if its size is within the broadcast limit.

    Larger inputs fall back to a shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    if size_bytes is None:
        size_bytes = rows.selectExpr(size_in_bytes(rows.schema)).first()[0]
    return F.broadcast(rows) if size_bytes <= BROADCAST_LIMIT_BYTES else rows


def is_broadcast(rows: DataFrame) -> bool:
    """Return whether `broadcast_if_small` added a hint to `rows`, so a join will not shuffle the other side."""
    return rows._jdf.logicalPlan().nodeName() == "ResolvedHint"


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize an aggregate for joining back to its source rows, and broadcast it if it is small enough."""
    return broadcast_if_small(materialize(rows))


def prepare_for_skew_join(rows: DataFrame, key: str) -> DataFrame:
    """Enable skew handling for a join on `key` that follows an aggregation by `key`, without changing the data.

    AQE splits a skewed partition only if the join shares its partitioning with no upstream or downstream operator.
    Recomputing the key column prevents Spark from reusing the aggregation's partitioning for the join.
    """
    return rows.withColumn(key, F.explode(F.array(key)))


def _value_size_sql(value: str, data_type: DataType) -> str:
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _value_size_sql(f"{value}.{field.name}", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({value}), 0)"
    if isinstance(data_type, ArrayType | MapType):
        return f"24L + 4L * coalesce(octet_length(to_json({value})), 0)"
    return "8L"
