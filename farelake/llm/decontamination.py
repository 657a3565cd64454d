"""Benchmark decontamination with spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002).

A document overlaps a benchmark item if a window of its words matches a window of the item up to a few substitutions.
A seed hashes only the positions selected by a fixed mask, so it still matches when a substitution falls on an ignored
position. The masks are validated to guarantee a hit in every such window, and every hit is verified word by word.

Words are runs of letters and digits, compared in lower case, so that punctuation and formatting cannot hide a leak.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.expressions import let, row_key, text_or_empty
from farelake.operators.joins import materialize_lookup, prepare_for_skew_join

TOKEN = r"[\p{L}\p{N}\p{M}]+"
WORDS_PER_CHUNK = 512

# Benchmark seeds are broadcast as a Bloom filter of at most this many 16-byte rows, regardless of the seed count.
BLOOM_FILTER_SIZE = 1 << 20


@dataclass(frozen=True)
class SeedFamily:
    """Spaced seed masks (1 = word is hashed, 0 = word is ignored) and the overlaps that they must detect.

    An item shorter than `window` must match in full, with at most one substitution, and is also searched with the
    `short_masks`. Items shorter than `min_words` are too short to indicate contamination and are ignored.
    """

    masks: tuple[str, ...] = ("1101111", "110010111")
    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    short_masks: tuple[str, ...] = ("111101",)

    def __post_init__(self) -> None:
        if (
            not self._hits(self.min_words, ())
            or max(self.min_words, *map(len, self.all_masks)) > self.window
        ):
            raise ValueError(
                "one mask must fit into min_words, and min_words and all masks into the window"
            )
        for length in range(self.min_words, self.window + 1):
            max_substitutions = (
                self.substitutions
                if length == self.window
                else self.short_substitutions
            )
            for mismatch_positions in combinations(range(length), max_substitutions):
                if not self._hits(length, mismatch_positions):
                    raise ValueError(
                        f"no mask finds a window of {length} words with substitutions at {mismatch_positions}"
                    )

    @property
    def all_masks(self) -> tuple[str, ...]:
        return (*self.masks, *self.short_masks)

    @property
    def short_substitutions(self) -> int:
        return min(self.substitutions, 1)

    def _hits(self, length: int, mismatch_positions: tuple[int, ...]) -> bool:
        return any(
            all(
                shift + offset not in mismatch_positions
                for offset in _mask_offsets(mask)
            )
            for mask in (self.all_masks if length < self.window else self.masks)
            for shift in range(length - len(mask) + 1)
        )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


DEFAULT_SEEDS = SeedFamily()


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = DEFAULT_SEEDS
) -> DataFrame:
    """Return one row per overlapping pair of document (`doc_id`, `text`) and benchmark item (`item_id`, `text`).

    Columns: the document's `key`, `item_id`, `first_word` and `end_word` (zero-based, end-exclusive bounds of the
    verified windows), `overlap_words` covered by those windows, and the minimum `substitutions` in any of them.
    """
    items = benchmark.select(F.col("item_id").alias("key"), "text")
    # On longer items, the short masks would only add false positives.
    mask_applies = (F.col("mask") < len(family.masks)) | (
        F.col("n_words") < family.window
    )
    item_seeds = _extract_seeds(items, family).filter(
        (F.col("n_words") >= family.min_words) & mask_applies
    )
    candidates = _apply_bloom_filter(
        _extract_seeds(
            documents.select(row_key(documents).alias("key"), "text"), family
        ),
        item_seeds,
    )
    context = F.slice("stretch", F.col("offset") + 1, 2 * family.window - 1)
    item_contexts = item_seeds.select(
        "seed",
        F.col("key").alias("item_id"),
        F.least("n_words", F.lit(family.window)).alias("length"),
        context.alias("item_around"),
    )
    # Force a sort-merge join: Spark would broadcast based on the benchmark's file size, but the contexts are 100x that.
    hits = candidates.select("seed", "key", "word", context.alias("around")).join(
        item_contexts.hint("merge"), "seed"
    )
    starts, length = F.col("starts"), F.col("length")
    covered_lengths = F.transform(
        starts, lambda start, index: F.least(length, F.get(starts, index + 1) - start)
    )
    return (
        hits.select("key", "item_id", "length", F.inline(_verify_windows(family)))
        .groupBy("key", "item_id", "length")
        .agg(
            F.sort_array(F.collect_set("start")).alias("starts"),
            F.min("substitutions").alias("substitutions"),
        )
        .select(
            "key",
            "item_id",
            F.array_min(starts).alias("first_word"),
            (F.array_max(starts) + length).alias("end_word"),
            _total(covered_lengths).alias("overlap_words"),
            "substitutions",
        )
    )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = DEFAULT_SEEDS
) -> DataFrame:
    """Return each document's `doc_id`, `contaminated` flag, overlapping item count (`n_items`) and longest overlap.

    Null and empty texts never match, on either side, and an empty benchmark leaves all documents uncontaminated. Rows
    with a null or duplicate `doc_id` are evaluated independently by their text. Items with the same id, including null,
    count as one. Other columns are ignored.
    """
    overlap_stats = (
        find_overlaps(documents, benchmark, family)
        .groupBy("key")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.max("overlap_words").alias("overlap_words"),
        )
    )
    return (
        documents.select(row_key(documents).alias("key"))
        .join(prepare_for_skew_join(overlap_stats, "key"), "key", "left")
        .select(
            "key.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            "n_items",
            "overlap_words",
        )
        .fillna(0, ["n_items", "overlap_words"])
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, family: SeedFamily = DEFAULT_SEEDS
) -> DataFrame:
    """Return the rows that `contamination_report` does not flag, keeping all columns."""
    contaminated_keys = materialize_lookup(
        find_overlaps(documents, benchmark, family).select("key").distinct()
    )
    return documents.join(
        contaminated_keys, row_key(documents) == contaminated_keys["key"], "left_anti"
    )


def _extract_seeds(texts: DataFrame, family: SeedFamily) -> DataFrame:
    """Compute the `seed` of each `mask` at each `word` position, with a short chunk of hashed words (`stretch`).

    From `offset` on, the chunk holds every window containing that word. The start of the text is padded with nulls.
    """
    margin = family.window - 1

    def split_into_chunks(padded: Column) -> Column:
        n_words = F.size(padded) - margin
        return F.transform(
            F.sequence(F.lit(0), n_words, F.lit(WORDS_PER_CHUNK)),
            lambda start: F.struct(
                n_words.alias("n_words"),
                start.alias("first"),
                F.slice(padded, start + 1, WORDS_PER_CHUNK + 2 * margin).alias(
                    "stretch"
                ),
            ),
        )

    def compute_seed(mask_index: int, mask: str) -> Column:
        selected = [
            F.get("stretch", F.col("offset") + (margin + offset))
            for offset in _mask_offsets(mask)
        ]
        return F.when(
            F.col("word") + len(mask) <= F.col("n_words"),
            F.xxhash64(F.lit(mask_index), *selected),
        )

    words = F.transform(
        F.regexp_extract_all(F.lower(text_or_empty(texts)), F.lit(TOKEN), 0),
        lambda word: F.xxhash64(word),
    )
    padded = F.concat(F.array_repeat(F.lit(None).cast("long"), margin), words)
    offsets = F.sequence(
        F.lit(0), F.least(F.lit(WORDS_PER_CHUNK - 1), F.col("n_words") - F.col("first"))
    )
    seeds = F.array(
        *(
            compute_seed(mask_index, mask)
            for mask_index, mask in enumerate(family.all_masks)
        )
    )
    return (
        texts.select("key", F.inline(let(padded, split_into_chunks)))
        .withColumn("offset", F.explode(offsets))
        .withColumn("word", F.col("first") + F.col("offset"))
        .select("*", F.posexplode(seeds).alias("mask", "seed"))
    )


def _apply_bloom_filter(seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Prefilter `seeds` with a Bloom filter built from `item_seeds`, so that few non-matching rows are shuffled."""
    cell = F.col("seed").bitwiseAND(BLOOM_FILTER_SIZE - 1)
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
    )
    bloom_filter = item_seeds.groupBy(cell.alias("cell")).agg(
        F.bit_or(bits).alias("bits")
    )
    might_contain = (cell == F.col("cell")) & (bits.bitwiseAND(F.col("bits")) == bits)
    return seeds.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def _verify_windows(family: SeedFamily) -> Column:
    """Return the windows around a hit that lie inside both texts and are within the substitution limit."""
    length = F.col("length")
    max_substitutions = F.when(length == family.window, family.substitutions).otherwise(
        family.short_substitutions
    )

    def build_windows(mismatches: Column) -> Column:
        # A position outside either text compares as null, which makes the window's total null.
        return F.transform(
            F.sequence(F.lit(0), F.size(mismatches) - length),
            lambda shift: F.struct(
                (F.col("word") + shift - (family.window - 1)).alias("start"),
                _total(F.slice(mismatches, shift + 1, length)).alias("substitutions"),
            ),
        )

    mismatches = F.zip_with(
        "around",
        "item_around",
        lambda doc_word, item_word: (doc_word != item_word).cast("int"),
    )
    return F.filter(
        let(mismatches, build_windows),
        lambda window: window["substitutions"] <= max_substitutions,
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)
