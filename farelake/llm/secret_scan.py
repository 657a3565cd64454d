"""Incremental secret scanning across all file versions, using a ledger to avoid rescanning the same text.

Each text is a blob, content-addressed by its SHA-256. The ledger records which rule versions have scanned a blob and
where they matched. A run scans only the (blob, rule version) pairs missing from the ledger, then joins the findings
back to every path and version containing the blob. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.expressions import (
    merge_columns,
    extract_spans,
    left_join_on,
    text_or_empty,
)
from farelake.operators.joins import materialize_lookup
from farelake.session import local_frame, materialize, release, eager_shuffle_cleanup
from farelake.sources.files import Files

LEDGER_SCHEMA = "blob_id binary, rule_versions array<string>, findings array<struct<rule_version: string, start: long, end: long>>"
SECRETS_TYPE = "array<struct<kind: string, start: long, end: long>>"
REDACTION = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A detection rule. Its Java regex must never match an empty string; matches are leftmost and non-overlapping.

    The secret is capture group `group`, which must end where the match ends. Secrets shorter than `min_length` are
    dropped. A finding spans only the secret, or the entire match including its prefix if `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule's fields, so an edited rule is never mistaken for one that has already run."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"Bearer ([\w.~+/=-]{20,})", 1),
    Rule("url_password", r"://[^\s/:@]*+:([^\s/@]++)(?=@)", 1),
)
# Reported spans include an assignment's variable name, whereas redaction preserves the name.
REPORT_RULES = tuple(
    replace(rule, whole_match=rule.kind == "assign") for rule in DEFAULT_RULES
)


class SecretLedger:
    """An append-only ledger of scan results, stored as a Parquet table at `path`.

    Each row stores a blob's findings together with the rule versions that were applied, so an interrupted run
    never marks a blob as scanned without recording its findings.

    `update` and `with_secrets` take file versions: rows with `text` and any other columns. Null text is treated as the
    empty blob, duplicate rows are scanned once and each get the results, and empty input scans nothing.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.path = path
        self.rules = tuple(dict.fromkeys(rules))

    def entries(self) -> DataFrame:
        if not Files(self.spark).exists(self.path):
            return local_frame(self.spark, [], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def update(self, versions: DataFrame, location_columns: Sequence[str]) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return how many were scanned.

        `location_columns`, such as path and commit, select a single copy of each blob to read. This avoids skew from
        shuffling every copy of a heavily duplicated blob to one task.
        """
        keyed_versions = versions.select(
            _blob_id(versions).alias("blob_id"),
            F.xxhash64(*location_columns).alias("copy"),
            text_or_empty(versions).alias("text"),
        )
        scanned = (
            self.entries()
            .groupBy("blob_id")
            .agg(F.flatten(F.collect_list("rule_versions")).alias("seen"))
        )
        pending_rules = F.array_except(
            self._rule_versions(), F.coalesce("seen", F.array())
        )
        with eager_shuffle_cleanup(self.spark):
            pending = materialize(
                keyed_versions.groupBy("blob_id")
                .agg(F.min("copy").alias("copy"))
                .join(scanned, "blob_id", "left")
                .select("blob_id", "copy", pending_rules.alias("rule_versions"))
                .filter(F.size("rule_versions") > 0)
            )
            num_pairs = pending.agg(F.sum(F.size("rule_versions"))).first()[0] or 0
            if num_pairs:
                blobs = keyed_versions.join(
                    pending, ["blob_id", "copy"]
                ).dropDuplicates(["blob_id", "copy"])
                self._scan(blobs).write.mode("append").parquet(self.path)
        release(pending)
        return num_pairs

    def with_secrets(self, versions: DataFrame) -> DataFrame:
        """Add a `secrets` column with the ledger's findings for each text under the current rules. Call `update` first.

        The column is an array of (`kind`, `start`, exclusive `end`) structs with offsets in code points, sorted by
        start and then rule order. It replaces any existing column of that name.
        """
        rule_position = F.array_position(
            self._rule_versions(), F.col("rule_version")
        ).cast("int")
        kind = F.element_at(F.lit([rule.kind for rule in self.rules]), F.col("rule"))
        sorted_findings = F.sort_array(
            F.collect_set(F.struct("start", "rule", kind.alias("kind"), "end"))
        )
        secrets = F.transform(
            sorted_findings,
            lambda finding: F.struct(finding["kind"], finding["start"], finding["end"]),
        )
        findings = materialize_lookup(
            self.entries()
            .select("blob_id", F.inline("findings"))
            .withColumn("rule", rule_position)
            .filter("rule > 0")
            .groupBy("blob_id")
            .agg(secrets.cast(SECRETS_TYPE).alias("secrets"))
        )
        return left_join_on(
            versions, _blob_id(versions), findings, findings["blob_id"]
        ).select(
            merge_columns(versions, secrets=F.coalesce(findings["secrets"], F.array()))
        )

    def _rule_versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules])

    def _scan(self, blobs: DataFrame) -> DataFrame:
        """Scan blobs and return ledger rows. A match's end offset is the running total of match and gap lengths."""
        running_window = Window.partitionBy("blob_id", "rule_version").orderBy("number")
        finding = F.struct(
            "rule_version", (F.col("end") - F.col("length")).alias("start"), "end"
        )
        return (
            blobs.select(
                "blob_id",
                "rule_versions",
                F.inline_outer(F.concat(*map(_find_matches, self.rules))),
            )
            .repartition("blob_id")
            .withColumn("end", F.sum("advance").over(running_window))
            .groupBy("blob_id", "rule_versions")
            .agg(
                F.collect_list(F.when(F.col("long_enough"), finding)).alias("findings")
            )
        )


def scan_secrets(
    versions: DataFrame,
    location_columns: Sequence[str],
    ledger_path: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Update the ledger from `versions` and return them with a `secrets` column. See SecretLedger."""
    ledger = SecretLedger(versions.sparkSession, ledger_path, rules)
    ledger.update(versions, location_columns)
    return ledger.with_secrets(versions)


def redacted(text: Column, secrets: Column, replacement: str = REDACTION) -> Column:
    """Replace each secret in `text`, merging overlapping or adjacent spans. Text without secrets is unchanged."""
    # With starts and ends sorted independently, a gap occurs exactly where an end precedes the next start.
    candidate_gaps = F.zip_with(
        F.array_prepend(F.sort_array(secrets["end"]), F.lit(0).cast("long")),
        F.array_append(F.sort_array(secrets["start"]), F.length(text).cast("long")),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    gaps = F.filter(
        candidate_gaps,
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == F.size(secrets)),
    )
    return F.when(
        F.size(secrets) > 0, F.array_join(extract_spans(text, gaps), replacement)
    ).otherwise(text)


def _blob_id(versions: DataFrame) -> Column:
    return F.unhex(F.sha2(text_or_empty(versions), 256))


def _find_matches(rule: Rule) -> Column:
    """Return the rule's matches if it is pending. Each has an `advance`: its length plus that of the preceding gap."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )
    matches = F.transform(
        parts,
        lambda part, index: F.struct(
            F.lit(rule.version).alias("rule_version"),
            index.alias("number"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("advance"),
            F.length(part["match" if rule.whole_match else "secret"]).alias("length"),
            (F.length(part["secret"]) >= rule.min_length).alias("long_enough"),
        ),
    )
    is_pending = F.array_contains("rule_versions", rule.version)
    return F.when(is_pending & F.regexp_like("text", pattern), matches).otherwise(
        F.array()
    )
