"""Weighted mixing of sources into shuffled shards, without a global sort.

1. Each source's documents are concatenated in a seeded order and split into blocks with a fixed word count.
2. The source's target is converted to an exact quota of block draws. Each epoch draws the blocks in a new permutation,
   and only the last draw is truncated, so the sampled word count equals the rounded target.
3. A binary tree allocates the quotas to shards. Each node splits its counts between its two children with one
   multivariate hypergeometric sample, matching the distribution of a global shuffle. Only counts are exchanged.
4. Each shard therefore receives a disjoint range of each source's draws, and shuffles its blocks locally.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.expressions import WORD, let, row_key, text_or_empty
from farelake.llm.hypergeometric import multivariate_hypergeometric
from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.operators.running import with_running_aggregate
from farelake.session import materialize

# Primes larger than any block count, so modular multiplication by one of them permutes the blocks of any source.
MULTIPLIERS = (
    2**61 - 1,
    2**62 - 57,
    2**60 - 93,
    2**59 - 55,
    2**58 - 27,
    2**57 - 13,
    2**56 - 5,
)
# Number of tree levels between repartitions of the nodes.
LEVELS_PER_STAGE = 6
# Each source is split into 2 ** LAYOUT_BITS buckets that are sorted independently.
LAYOUT_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of `budget` times the total word count, with each source capped at `max_repeats` epochs."""

    budget: float = 1.0
    max_repeats: float = 2.0
    block_words: int = 1024
    blocks_per_shard: int = 4096
    min_shards: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.budget, self.max_repeats) < 0
            or min(self.block_words, self.blocks_per_shard, self.min_shards) < 1
        ):
            raise ValueError(
                "budget and repeats can't be negative, and sizes must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. Its DataFrames hold only metadata, not text.

    documents: a unique `row` id, `key`, `source`, `size`, `source_size` and `target` for every input row.
    pieces: one row per document span in a block: `shard`, the block's `position` in the shard, the span's `offset` in
        the block, the `epoch` (pass over the source), and `row`, `key`, `source`, `first_word` and `n_words`.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, `target`, words `taken` and first mix position."""
        sample_stats = self.pieces.groupBy("row").agg(
            F.sum("n_words").alias("taken"),
            F.min(F.struct("shard", "position")).alias("first"),
        )
        return self.documents.join(sample_stats, "row", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
            F.col("first.shard").alias("first_shard"),
            F.col("first.position").alias("first_position"),
        )

    def texts(self, documents: DataFrame) -> DataFrame:
        """Return the spans with their `text`, sorted within each shard. `documents` must be the plan's input."""
        sort_cols = ("shard", "position", "offset")
        spans = self.pieces.groupBy("row", "key", "source").agg(
            F.collect_list(
                F.struct(*sort_cols, "epoch", "first_word", "n_words")
            ).alias("cuts")
        )

        def add_span_texts(words: Column) -> Column:
            def extract_text(span: Column) -> Column:
                return F.array_join(
                    F.slice(words, span["first_word"] + 1, span["n_words"]), ""
                )

            return F.transform(
                "cuts", lambda span: span.withField("text", extract_text(span))
            )

        words_with_whitespace = F.regexp_extract_all(
            "text", F.lit(WORD + r"[\x20\x09-\x0D]*"), 0
        )
        texts = documents.select(
            row_key(documents).alias("key"), "text"
        ).dropDuplicates(["key"])
        return (
            spans.join(texts, "key")
            .select(
                "key.doc_id",
                "source",
                F.inline(let(words_with_whitespace, add_span_texts)),
            )
            .repartition("shard")
            .sortWithinPartitions(*sort_cols)
        )


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle` round-robin, ordering sources by code point with null last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(
        F.lit([float(weight) for weight in cycle]), source_index % len(cycle)
    )
    return documents.select("source").distinct().withColumn("weight", weight)


def mix_sources(documents: DataFrame, weights: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of `documents` (`doc_id`, `source`, `text`) according to `weights` (`source`, `weight`).

    The budget is split between sources by weight. Each is capped at `max_repeats`, and any excess is redistributed to
    the others. At most a few thousand sources are expected, since each tree node holds a count per source.

    Null is a valid source, and sources without a positive weight are not sampled. Null or empty text has size 0 and is
    never sampled. Duplicate rows and rows with null ids count as separate documents, empty input gives an empty mix,
    and other columns are ignored. The mix depends on the rows and the config, not on row order or partitioning.
    """
    doc_sizes = materialize(
        documents.select(
            F.monotonically_increasing_id().alias("row"),
            row_key(documents).alias("key"),
            "source",
            F.regexp_count(text_or_empty(documents), F.lit(WORD))
            .cast("long")
            .alias("size"),
        )
    )
    sources = materialize(
        _with_quotas(_compute_targets(doc_sizes, weights, config), config.block_words)
    )
    shard_quotas = allocate_shard_quotas(sources, config).join(
        broadcast_if_small(sources.drop("source")), "source_no"
    )
    blocks = _sample_blocks(shard_quotas, config)
    span_start = F.greatest("start", "block_start")
    span_end = F.least(
        F.col("start") + F.col("size"), F.col("block_start") + F.col("block_size")
    )
    spans = (
        _assign_blocks(
            join_null_safe(
                doc_sizes, sources.select("source", "source_no"), ["source"]
            ),
            config,
        )
        # Force a sort-merge join: Spark estimates the size of `blocks` from before the explode and would broadcast it.
        .join(blocks.hint("merge"), ["source_no", "block"])
        .filter(span_start < span_end)
        .select(
            *(
                "shard",
                "position",
                (span_start - F.col("block_start")).cast("int").alias("offset"),
                "epoch",
            ),
            *("row", "key", "source"),
            (span_start - F.col("start")).cast("int").alias("first_word"),
            (span_end - span_start).cast("int").alias("n_words"),
        )
    )
    return MixPlan(
        join_null_safe(
            doc_sizes, sources.select("source", "source_size", "target"), ["source"]
        ),
        spans,
    )


def allocate_shard_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Split each `source_no`'s `quota` across equal-sized shards: a `shard` gets `count` draws from `first_draw`."""
    n_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    n_shards = max(config.min_shards, -(-n_blocks // config.blocks_per_shard))
    low = F.col("low")
    high = F.col("high")
    shares = F.col("shares")
    mid = F.shiftright(low + high, 1)

    def count_blocks_before(shard: Column) -> Column:
        return shard.cast("long") * (n_blocks // n_shards) + F.least(
            shard, F.lit(n_blocks % n_shards)
        )

    def make_node(
        start_shard: Column, end_shard: Column, node_shares: Column
    ) -> Column:
        return F.struct(
            start_shard.alias("low"),
            end_shard.alias("high"),
            node_shares.alias("shares"),
        )

    def skip_draws(share: Column, n_draws: Column) -> Column:
        return share.withField("first_draw", share["first_draw"] + n_draws).withField(
            "count", share["count"] - n_draws
        )

    def split_node(left_counts: Column) -> Column:
        left = F.zip_with(
            shares, left_counts, lambda share, count: share.withField("count", count)
        )
        return F.array(
            make_node(low, mid, left),
            make_node(mid, high, F.zip_with(shares, left_counts, skip_draws)),
        )

    left_capacity = count_blocks_before(mid) - count_blocks_before(low)
    node_seed = F.xxhash64(F.lit(config.seed), low, high)
    children = let(
        multivariate_hypergeometric(shares["count"], left_capacity, node_seed),
        split_node,
    )

    root_share = F.struct(
        "source_no",
        F.lit(0).cast("long").alias("first_draw"),
        F.col("quota").alias("count"),
    )
    nodes = sources.agg(
        F.lit(0).alias("low"),
        F.lit(n_shards).alias("high"),
        F.sort_array(F.collect_list(root_share)).alias("shares"),
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(F.inline(children)).filter(low < high)
        if level % LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                min(2**level, sources.sparkSession.sparkContext.defaultParallelism),
                "low",
            )
    return nodes.select(low.alias("shard"), F.inline("shares")).filter("count > 0")


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's `target` word count with the water-filling algorithm.

    Sources reach their limits in order of limit / weight. For each source, assuming that all earlier sources are capped
    gives a candidate level (words per unit of weight) for the rest. The actual level is the highest candidate.
    """
    positive = (
        weights.filter("weight > 0 AND NOT isnan(weight)")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    limit = F.col("source_size") * float(config.max_repeats)
    fill_window = Window.orderBy(F.asc_nulls_last(limit / F.col("weight")), "source")
    global_window = fill_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = F.sum("source_size").over(global_window) * float(config.budget)
    allocated = F.coalesce(
        F.sum(limit).over(fill_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    remaining_weight = F.sum("weight").over(
        fill_window.rowsBetween(0, Window.unboundedFollowing)
    )
    uncapped_target = F.coalesce(
        F.col("weight") * F.max("level").over(global_window), F.lit(0.0)
    )
    return (
        join_null_safe(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            positive,
            ["source"],
            "left",
        )
        .withColumn("level", (budget - allocated) / remaining_weight)
        .withColumns(
            {
                "target": F.least(limit, uncapped_target),
                "source_no": F.row_number().over(fill_window),
            }
        )
        .select("source", "source_no", "source_size", "target")
    )


def _with_quotas(targets: DataFrame, block_words: int) -> DataFrame:
    """Add the number of `words` to sample, the `blocks` per epoch, and the `quota` of block draws."""
    partial_epoch_blocks = (
        f"(words % source_size + {block_words - 1}) div {block_words}"
    )
    return targets.selectExpr(
        "*",
        "bigint(round(target)) AS words",
        f"(source_size + {block_words - 1}) div {block_words} AS blocks",
        f"IF(source_size = 0, 0, words div source_size * blocks + {partial_epoch_blocks}) AS quota",
    )


def _sample_blocks(shard_quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Map each draw to a block and a position in its shard. A source's partial block is drawn last in each epoch."""
    full_blocks = F.expr(f"source_size div {config.block_words}")
    epoch_seed = F.xxhash64(F.lit(config.seed), "source_no", "epoch")
    multiplier = F.get(
        F.lit(list(MULTIPLIERS)),
        F.pmod(epoch_seed, F.lit(len(MULTIPLIERS))).cast("int"),
    )
    permuted = F.pmod(
        F.col("step").cast("decimal(18, 0)") * multiplier + F.xxhash64(epoch_seed),
        full_blocks,
    )
    epoch_words = F.least(
        "source_size", F.col("words") - F.col("epoch") * F.col("source_size")
    )
    draw_key = ("source_no", "draw")
    shuffle_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(*draw_key, F.lit(config.seed)), *draw_key
    )
    return (
        shard_quotas.withColumn(
            "draw",
            F.explode(
                F.sequence("first_draw", F.col("first_draw") + F.col("count") - 1)
            ),
        )
        .withColumns(
            {
                "epoch": F.expr("draw div blocks"),
                "step": F.col("draw") % F.col("blocks"),
            }
        )
        .withColumn(
            "block",
            F.when(F.col("step") < full_blocks, permuted.cast("long")).otherwise(
                F.col("step")
            ),
        )
        .select(
            "shard",
            (F.row_number().over(shuffle_window) - 1).alias("position"),
            "source_no",
            "epoch",
            "block",
            (F.col("block") * config.block_words).alias("block_start"),
            F.least(
                F.lit(config.block_words),
                epoch_words - F.col("step") * config.block_words,
            ).alias("block_size"),
        )
    )


def _assign_blocks(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Add each document's `start` word offset within its source, and explode to one row per overlapping `block`."""
    sort_key = F.struct(F.xxhash64("key", F.lit(config.seed)).alias("hash"), "row")
    running_totals = with_running_aggregate(
        doc_sizes.filter("size > 0").withColumn("lot", sort_key),
        "sum",
        "size",
        keys=["source_no"],
        order="lot",
        bucket=f"shiftright(lot.hash, {64 - LAYOUT_BITS})",
    )
    block_expr = f"explode(sequence(start div {config.block_words}, (running - 1) div {config.block_words})) AS block"
    return running_totals.withColumn(
        "start", F.col("running") - F.col("size")
    ).selectExpr("*", block_expr)
