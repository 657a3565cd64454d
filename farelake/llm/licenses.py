"""License detection by TF-IDF cosine similarity to templates. Files without a notice inherit their folder's license.

The whole text is searched for notices. Candidate passages are sentences or lines, comment blocks, paragraphs, and runs
of adjacent lines or paragraphs that resemble the templates, so matching doesn't depend on line wrapping. A license file
(LICENSE, COPYING, etc.) is also scored line by line and as a whole. A single word within other text, such as the German
"Mit." or `version = 2.1`, is not treated as a sentence: it is scored as part of its run and its paragraph.

Vectors are sparse, with one row per unigram or bigram, and are joined to the templates on the term. A passage is pruned
before that join only if an upper bound on its cosine similarity rules out every template.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.expressions import (
    merge_columns,
    left_join_on,
    let,
    row_key,
    text_or_empty,
)
from farelake.llm.license_templates import DEFAULT_TEMPLATES, ALL_RIGHTS_RESERVED
from farelake.operators.joins import materialize_lookup, prepare_for_skew_join
from farelake.session import local_frame, materialize, release

MIN_COSINE = 0.5
COSINE_DIGITS = 9

LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]+)?(\.(txt|md|rst|lesser))?$"
)
SENTENCE_END = r"\n|(?<=[.;])\s"
# A line without letters or digits, or a block comment or docstring delimiter.
PARAGRAPH_END = r"\n[^\p{L}\d\n]*+\n|/\*|\*/|<!--|-->|\"{3}|'{3}"
COMMENT_BLOCK = r"(?m)(?:^[ \t]*(?://|/?\*|#|--|;|%).*\R?)++"
TOKEN = r"\p{L}+|\d+(?:\.\d+)?"
LETTERS = r"^\p{L}+$"
TWO_WORDS = r"\p{L} [\d. ]*+\p{L}"
# Notices are inconsistent about articles and the trailing zero in versions such as 3.0, so ignore both.
IGNORED_TOKENS = r"\b(?:the|an?)\b|(?<=\d)\.0\b"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = DEFAULT_TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Add `license`, `cosine`, `origin` and `license_path` columns to `files` (`path`, `text`).

    `origin` is `license_file` or `header` if the file declares its own license. Otherwise the license is `inherited`
    from the nearest enclosing folder with a recognized license file, or all four columns are null. If a file or folder
    has several notices, a named license takes precedence over a bare "all rights reserved", followed by the highest dot
    product with the template; remaining ties are broken by identifier and path. `cosine` is the highest similarity to
    that license of any passage in the declaring file. `templates` are (identifier, text) pairs.

    Null or empty text declares no license, and null paths are excluded from inheritance. Every input row is returned,
    including duplicates. Existing columns are preserved unless they share a name with one of the four output columns.
    """
    declared = _find_declared_licenses(files, templates, min_cosine)
    inherited = _find_inherited_licenses(
        files.select(_parent_folders(files["path"]).alias("folder")).distinct(),
        declared,
    )
    own = declared.select(
        F.col("key").alias("own_key"), F.col("notice").alias("own_notice")
    )
    notice = F.coalesce(own["own_notice"], inherited["inherited_notice"])
    own_origin = F.when(files["path"].rlike(LICENSE_FILE), "license_file").otherwise(
        "header"
    )
    origin = F.when(own["own_notice"].isNotNull(), own_origin).when(
        notice.isNotNull(), "inherited"
    )
    with_own_notice = left_join_on(files, row_key(files, "path"), own, own["own_key"])
    return left_join_on(
        with_own_notice, _parent_folders(files["path"]), inherited, inherited["folder"]
    ).select(
        merge_columns(
            files,
            license=notice.license,
            cosine=notice.cosine,
            origin=origin,
            license_path=notice.path,
        )
    )


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]] = DEFAULT_TEMPLATES
) -> DataFrame:
    """Return the nearest template's `license`, `cosine` similarity and `dot` product for each passage (unique `id`,
    `text`) that shares a term with a template.

    Each term is weighted by 1 + ln(count) times its IDF over the templates, so the result for a passage doesn't depend
    on the other passages in the input.
    """
    vocabulary = materialize_lookup(
        _build_template_index(passages.sparkSession, templates)
    )
    return _find_nearest_templates(
        passages.select("id", _tokenize(F.lower("text")).alias("words")),
        vocabulary,
        len(templates),
    )


@dataclass(frozen=True)
class _Wording:
    """A passage prefilter built from the template `terms`. Reaching `min_cosine` requires one of the `cues`.

    `lone` holds the terms of single-word templates.
    """

    terms: list[str]
    cues: list[str]
    lone: list[str]
    min_share: float

    @classmethod
    def of(cls, vocabulary: DataFrame, min_cosine: float) -> "_Wording":
        """Build the prefilter from the template index, selecting cues by prefix filtering.

        The terms two vectors share account for at least a fraction cosine ** 2 of each one's squared norm. Each
        template can therefore skip terms that together account for less, and the rest become cues. Any term order
        is exact; skipping short, common terms gives the fewest false positives.
        """
        min_share = max(min_cosine - 10**-COSINE_DIGITS, 0.0) ** 2
        template_window = Window.partitionBy("template")
        prefix_window = template_window.orderBy(F.length("term") * F.col("idf"), "term")
        share = F.sum((F.col("weight") / F.col("norm")) ** 2).over(prefix_window)
        n_words = F.count_if(F.col("term").rlike(LETTERS)).over(template_window)
        postings = vocabulary.select("term", "idf", F.inline("postings"))
        tagged = postings.select(
            "term",
            F.when(share >= min_share, F.col("term")),
            F.when(n_words < 2, F.col("term")),
        )
        rows = tagged.collect()
        terms, cues, single_word_terms = (
            sorted({row[i] for row in rows} - {None}) for i in range(3)
        )
        return cls(terms, cues, single_word_terms, min_share)

    def may_match(self, terms: Column) -> Column:
        """Return false only if a passage with these terms cannot reach `min_cosine` with any template."""

        def has_enough_known_terms(unknown: Column) -> Column:
            # (1 + ln(count)) ** 2 is at most 4/e times the count, and out-of-vocabulary terms have the highest IDF.
            known_bound = (F.size(terms) - F.size(unknown)) * (4 / math.e)
            return (
                known_bound
                >= (known_bound + F.size(F.array_distinct(unknown))) * self.min_share
            )

        return F.exists(terms, lambda term: term.isin(self.cues)) & let(
            self._unknown(terms), has_enough_known_terms
        )

    def is_sentence(self, words: Column) -> Column:
        """Check for at least two non-numeric words, or a word from a single-word template."""
        return F.array_join(words, " ").rlike(TWO_WORDS) | F.exists(
            words, lambda word: word.isin(self.lone)
        )

    def continues_notice(self, pairs: Column) -> Column:
        """Check whether enough of a segment's bigrams occur in the templates. Blank lines and clause numbers pass."""
        return F.size(self._unknown(pairs)) <= F.size(pairs) * (1 - self.min_share)

    def _unknown(self, terms: Column) -> Column:
        return F.filter(terms, lambda term: ~term.isin(self.terms))


def _find_nearest_templates(
    passages: DataFrame, vocabulary: DataFrame, n_templates: int
) -> DataFrame:
    # Append a null posting to each term so the same aggregation also computes the passage's squared norm.
    postings = F.array_append(F.coalesce("postings", F.array()), F.lit(None))
    weight = F.col("frequency") * F.coalesce("idf", _idf(F.lit(0), n_templates))
    squared_norm = F.max(F.when(F.col("template").isNull(), F.col("dot"))).over(
        Window.partitionBy("id")
    )
    cosine = F.round(F.col("dot") / F.col("norm") / F.sqrt(squared_norm), COSINE_DIGITS)
    return (
        _term_frequencies(passages.repartition("id"))
        .join(vocabulary, "term", "left")
        .select("id", weight.alias("own_weight"), F.inline(postings))
        .groupBy("id", "template", "license", "norm")
        .agg(
            F.sum(F.col("own_weight") * F.coalesce("weight", "own_weight")).alias("dot")
        )
        .withColumn("cosine", cosine)
        .filter("template IS NOT NULL")
        .groupBy("id")
        .agg(
            F.min(
                F.struct(
                    -F.col("cosine"),
                    "license",
                    "cosine",
                    F.round("dot", 6).alias("dot"),
                )
            ).alias("best")
        )
        .select("id", "best.license", "best.cosine", "best.dot")
    )


def _find_declared_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the `key` and best `notice` of each file that has one. Notices are structs that sort best first."""
    vocabulary = materialize_lookup(
        _build_template_index(files.sparkSession, templates)
    )
    prefilter = _Wording.of(vocabulary, min_cosine)
    candidates = let(
        F.lower(text_or_empty(files)),
        lambda text: _extract_passages(
            text, files["path"].rlike(LICENSE_FILE), prefilter
        ),
    )
    passages = materialize(
        files.select(
            row_key(files, "path").alias("key"), F.explode(candidates).alias("text")
        ).withColumn("id", F.unhex(F.md5("text")))
    )
    # Deduplicate passages so a notice shared by many files is scored only once.
    deduped = (
        passages.select("id", "text")
        .distinct()
        .select("id", F.split("text", " ").alias("words"))
    )
    matches = _find_nearest_templates(deduped, vocabulary, len(templates)).filter(
        F.col("cosine") >= min_cosine
    )
    notice = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED,
        -F.col("dot"),
        "license",
        "cosine",
        "key.path",
    )
    file_matches = passages.drop("text").join(
        prepare_for_skew_join(matches, "id"), "id"
    )
    by_license = file_matches.groupBy("key", "license").agg(
        F.max("dot").alias("dot"), F.max("cosine").alias("cosine")
    )
    declared = materialize(by_license.groupBy("key").agg(F.min(notice).alias("notice")))
    release(passages)
    return declared


def _find_inherited_licenses(folders: DataFrame, declared: DataFrame) -> DataFrame:
    """Return the `inherited_notice` of each `folder` from the nearest license file in or above it, if there is one."""
    licensed_folders = (
        declared.filter(F.col("key.path").rlike(LICENSE_FILE))
        .groupBy(_parent_folders(F.col("key.path")).alias("ancestor"))
        .agg(F.min("notice").alias("notice"))
    )
    inherited = (
        folders.withColumn(
            "depth", F.explode(F.sequence(F.lit(0), F.array_size("folder")))
        )
        .withColumn("ancestor", F.slice("folder", 1, F.col("depth")))
        .join(prepare_for_skew_join(licensed_folders, "ancestor"), "ancestor")
        .groupBy("folder")
        .agg(F.max_by("notice", "depth").alias("inherited_notice"))
    )
    return prepare_for_skew_join(inherited, "folder")


def _parent_folders(path: Column) -> Column:
    """Return the directory components of a file path."""
    return F.regexp_extract_all(path, F.lit("([^/]++)/"), 1)


def _extract_passages(
    text: Column, is_license_file: Column, prefilter: _Wording
) -> Column:
    """Return the distinct passages of `text` that may match a template, as strings of space-separated tokens."""

    def build_passages(by_paragraph: Column) -> Column:
        sentences = F.flatten(by_paragraph)
        paragraphs = F.transform(by_paragraph, F.flatten)
        license_file_passages = F.array_append(
            F.transform(F.split(text, "\n"), _tokenize), F.flatten(sentences)
        )
        return F.concat(
            F.filter(
                F.concat(sentences, _extract_notice_runs(sentences, prefilter)),
                prefilter.is_sentence,
            ),
            paragraphs,
            _extract_notice_runs(paragraphs, prefilter),
            F.transform(F.regexp_extract_all(text, F.lit(COMMENT_BLOCK), 0), _tokenize),
            F.when(is_license_file, license_file_passages).otherwise(F.array()),
        )

    tokens = F.transform(
        F.split(text, PARAGRAPH_END),
        lambda para: F.transform(F.split(para, SENTENCE_END), _tokenize),
    )
    candidates = F.filter(
        let(tokens, build_passages),
        lambda words: let(_terms(words), prefilter.may_match),
    )
    return F.array_distinct(
        F.transform(candidates, lambda words: F.array_join(words, " "))
    )


def _extract_notice_runs(segments: Column, prefilter: _Wording) -> Column:
    """Merge each run of adjacent notice-like segments into one token array, with no limit on run length."""

    def words_or_separator(words: Column) -> Column:
        return F.when(
            let(_bigrams(words), prefilter.continues_notice), words
        ).otherwise(F.array(F.lit("\n")))

    delimited_runs = F.array_join(
        F.flatten(F.transform(segments, words_or_separator)), " "
    )
    return F.transform(
        F.regexp_extract_all(delimited_runs, F.lit(r"\S(?:.*\S)?"), 0),
        lambda run: F.split(run, " "),
    )


def _tokenize(text: Column) -> Column:
    """Tokenize already lowercased text, normalizing "licence" to "license"."""
    normalized = F.regexp_replace(
        F.replace(text, F.lit("licenc"), F.lit("licens")), IGNORED_TOKENS, ""
    )
    return F.regexp_extract_all(normalized, F.lit(TOKEN), 0)


def _bigrams(words: Column) -> Column:
    return F.array_compact(
        F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
    )


def _terms(words: Column) -> Column:
    return F.concat(words, _bigrams(words))


def _term_frequencies(texts: DataFrame) -> DataFrame:
    """Compute the sublinear `frequency`, 1 + ln(count), of each `term` in the `words` of each `id`."""
    grouped = texts.select(
        "id", F.explode(_terms(F.col("words"))).alias("term")
    ).groupBy("id", "term")
    return grouped.agg((1 + F.ln(F.count("*"))).alias("frequency"))


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of the templates, with the `idf` and `postings` of each `term`."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    texts = local_frame(
        spark, rows, "template int, license string, text string"
    ).coalesce(1)
    tokenized = texts.select(
        F.struct("template", "license").alias("id"),
        _tokenize(F.lower("text")).alias("words"),
    )
    return (
        _term_frequencies(tokenized)
        .withColumn(
            "idf", _idf(F.count("*").over(Window.partitionBy("term")), len(templates))
        )
        .withColumn("weight", F.col("frequency") * F.col("idf"))
        .withColumn(
            "norm", F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("id")))
        )
        .groupBy("term", "idf")
        .agg(
            F.collect_list(
                F.struct("id.template", "id.license", "norm", "weight")
            ).alias("postings")
        )
    )


def _idf(document_frequency: Column, n_templates: int) -> Column:
    return F.ln((n_templates + 2) / (document_frequency + 1))
