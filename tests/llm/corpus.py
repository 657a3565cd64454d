"""Helpers for building small test corpora."""

import random
import re

import pyarrow.parquet as pq

from farelake.session import local_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\f\r",
    "one",
    "Two  WORDS",
    "É é x \U0001f600 İ \x00\x1c z",
    "x" * 70_000,
]


def generate_text(seed, num_words, vocabulary=100_000):
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text) rows."""
    return local_frame(spark, rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names could collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in names))


def read_sample_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
