"""Build a shuffled training mix: quality filtering, deduplication, decontamination, secret redaction, source mixing.

Each stage takes the session, the previous stage's output and the source table directory. Its result is materialized
to shared storage, so losing an executor recomputes at most part of one stage.

Every stage treats null text as empty, evaluates rows with a null or duplicate id on their own text, and returns an
empty result for empty input. All stages except the last preserve the input columns, including any extra ones.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.decontamination import drop_contaminated
from farelake.llm.quality import drop_low_quality
from farelake.llm.queries import train_quality_classifier, read_table, plan_training_mix
from farelake.llm.secret_scan import redacted, scan_secrets
from farelake.llm.simhash import drop_near_duplicates
from farelake.session import materialize, release, scratch_path, eager_shuffle_cleanup


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on `labels.quality`. Keep all if there are no usable labels."""
    return drop_low_quality(
        docs, train_quality_classifier(docs, read_table(spark, data_dir, "labels"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a `benchmark` passage, even with a few words changed."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars` where the text changed. No documents are dropped."""
    scan_input = docs.select("doc_id", "text", F.struct("*").alias("row"))
    scanned = scan_secrets(scan_input, ["doc_id"], scratch_path(spark, "ledger"))
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return (
        scanned.withColumn("text", redacted(F.col("text"), F.col("secrets")))
        .select(
            F.col("row")
            .withField("text", F.col("text"))
            .withField("n_chars", n_chars)
            .alias("row")
        )
        .select("row.*")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the training mix: text chunks keyed by `shard`, `position` and `offset`, with `doc_id` and `source`."""
    return plan_training_mix(docs).texts(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `data_dir` and return the training mix."""
    docs = read_table(spark, data_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            previous_docs, docs = docs, materialize(stage(spark, docs, data_dir))
            release(previous_docs)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into a shuffled training mix."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="new folder for the mix, with one subfolder per shard",
    )
    args = parser.parse_args()
    mix = run(SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.data)
    mix.sortWithinPartitions("shard", "position", "offset").write.partitionBy(
        "shard"
    ).parquet(args.output)


if __name__ == "__main__":
    main()
