"""Named queries that run the corpus operators on a directory of source tables with production settings."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.byte_network import ByteNetwork
from farelake.llm.chat import (
    DEFAULT_TEMPLATE,
    TURNS_PER_RECORD,
    content_part,
    format_conversations,
)
from farelake.llm.decontamination import contamination_report
from farelake.llm.language_model import score_documents, train_language_model
from farelake.llm.mixing import MixPlan, MixConfig, assign_cyclic_weights, mix_sources
from farelake.llm.neighbours import build_index, search
from farelake.llm.quality import QUALITY_THRESHOLD, train_classifier, with_quality_score
from farelake.llm.secret_scan import BASE_RULES, REPORT_RULES, scan_secrets
from farelake.llm.simhash import find_near_duplicate_groups
from farelake.llm.substrings import remove_duplicate_substrings
from farelake.operators.joins import materialize_lookup, join_null_safe
from farelake.session import scratch_path

LANGUAGE_MODEL_FOLDS = 5
CLASSIFIER_FOLDS = 3
QUERY_EVERY, NEIGHBOURS = 50, 5
WEIGHT_CYCLE = (3, 1, 2)
MIX_CONFIG = MixConfig(budget=1.5, max_repeats=2)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(source_dir).rstrip('/')}/{name}.parquet")


def load_reference_sql(name: str) -> str:
    """Load `sql/<name>.sql`, a DuckDB query that computes the reference result directly from the source tables."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text()


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which documents share a word 13-gram with a benchmark item, allowing up to two substitutions."""
    return contamination_report(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest of the base rules' findings."""

    def format_findings(secrets: Column) -> Column:
        entries = F.transform(
            secrets,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(entries, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    documents = read_table(spark, sf_dir, "documents")
    return scan_secrets(
        documents, ["doc_id"], scratch_path(spark, "ledger"), REPORT_RULES
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("secrets")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's probability and perplexity under a trigram model trained on 80% of the corpus."""
    documents = read_table(spark, sf_dir, "documents")
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(
        documents.filter(~is_held_out), scratch_path(spark, "language-model")
    )
    return score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its component (edges at Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove word 13-grams seen in an earlier document; report removed word counts and a digest of the rest."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_duplicate_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "longest_repeat",
    )


def train_quality_classifier(documents: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Train a classifier on the `quality` labels, excluding the held-out third."""
    train_labels = labels.filter(~held_out(CLASSIFIER_FOLDS)).select(
        "doc_id", F.col("quality").alias("label")
    )
    return train_classifier(documents, train_labels)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using only its text."""
    documents = read_table(spark, sf_dir, "documents")
    return with_quality_score(
        documents,
        train_quality_classifier(documents, read_table(spark, sf_dir, "labels")),
    ).select(
        "doc_id",
        held_out(CLASSIFIER_FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each embedding whose id is divisible by 50, excluding itself."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return search(
        build_index(embeddings),
        embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0),
        NEIGHBOURS,
    )


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text turns (`conv_id`, `turn`, `role`, `text`), parse the output back and compute its digests.

    Matching the input's digests proves that formatting is lossless and that the loss mask covers the right text. Each
    digest covers a full conversation, so this check, unlike formatting, requires each conversation to fit in one row.
    """
    conversations = conversations.select("conv_id", "turn", "role", "text")
    in_first_record = F.col("turn").between(0, TURNS_PER_RECORD - 1).eqNullSafe(True)
    multi_record_ids = materialize_lookup(
        conversations.filter(~in_first_record).select("conv_id").distinct()
    )
    single_record, multi_record = (
        _round_trip_turns(
            join_null_safe(conversations, multi_record_ids, ["conv_id"], how)
        )
        for how in ("left_anti", "left_semi")
    )
    sorted_records = F.sort_array(
        F.collect_list(F.struct(F.col("record").isNull(), "record", "turns", "loss"))
    )
    reassembled = multi_record.groupBy("conv_id").agg(
        *(
            F.array_join(sorted_records[name], "").alias(name)
            for name in ("turns", "loss")
        ),
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
    )
    return single_record.unionByName(reassembled, allowMissingColumns=True).select(
        "conv_id",
        "n_turns",
        F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _round_trip_turns(turns: DataFrame) -> DataFrame:
    """Format plain-text turns into records, then parse the `turns` and `loss` text back out of each record."""
    records = format_conversations(
        turns.withColumn("parts", F.array(content_part("text", text=F.col("text"))))
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return records.withColumn(
        "turns", DEFAULT_TEMPLATE.read_turns(F.col("text"))
    ).select(
        "conv_id",
        "record",
        F.size("turns").alias("n_turns"),
        F.array_join(lines, "").alias("turns"),
        F.array_join(
            DEFAULT_TEMPLATE.read_loss_texts(F.col("text"), F.col("loss_spans")), ""
        ).alias("loss"),
        F.length("text").alias("formatted_chars"),
    )


def plan_training_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix 1.5x the corpus size, cycling source weights through 3, 1, 2 and using each source at most twice."""
    return mix_sources(
        documents, assign_cyclic_weights(documents, WEIGHT_CYCLE), MIX_CONFIG
    )


def source_mix_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words the training mix uses from each document, along with its source's size and target."""
    return plan_training_mix(read_table(spark, sf_dir, "documents")).usage()
