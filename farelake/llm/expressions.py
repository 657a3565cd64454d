"""Column expressions shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def text_or_empty(df: DataFrame) -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(df["text"], F.lit(""))


def row_key(df: DataFrame, id_col: str = "doc_id") -> Column:
    """Build the key for joining results back to their rows: the row's id and a hash of its text.

    The struct is never null, is null-safe on the id, and distinguishes rows with the same id but different texts.
    """
    # Stored keys have nullable fields. Non-nullable fields would be cast in the join, causing a second shuffle.
    key_schema = (
        f"struct<{id_col}: {df.select(id_col).dtypes[0][1]}, text_hash: bigint>"
    )
    return F.struct(df[id_col], F.xxhash64(text_or_empty(df))).cast(key_schema)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row. Inlined in a lambda, it would be evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def extract_spans(text: Column, spans: Column) -> Column:
    """Extract the substrings of `text` for an array of spans (`start`, exclusive `end`) in zero-based code points.

    Slices a fixed-width encoding, because `substring` would otherwise scan the text from its start for each span.
    """

    def extract_span(encoded: Column, span: Column) -> Column:
        start, end = (4 * span[field].cast("int") for field in ("start", "end"))
        span_bytes = F.substring(encoded, start + 1, end - start)
        # The decoder strips one leading byte order mark, so prepend one to preserve any that belongs to the text.
        return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda encoded: F.transform(spans, lambda span: extract_span(encoded, span)),
    )


def left_join_on(
    df: DataFrame, key: Column, other: DataFrame, other_key: Column
) -> DataFrame:
    """Left join on a computed `key`, projected first because computing it in the condition would shuffle the text."""
    temp_col = f"key_{uuid.uuid4().hex}"
    return (
        df.withColumn(temp_col, key)
        .join(other, F.col(temp_col) == other_key, "left")
        .drop(temp_col)
    )


def merge_columns(df: DataFrame, **new_columns: Column) -> list[Column]:
    """Return the columns of `df` plus `new_columns`, to select after a join. Same-named columns are replaced."""
    existing_columns = {
        name.lower(): df["`" + name.replace("`", "``") + "`"] for name in df.columns
    }
    return list(
        (
            existing_columns
            | {name: column.alias(name) for name, column in new_columns.items()}
        ).values()
    )
