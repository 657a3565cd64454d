"""Chat formatting: render turns of typed content parts as a single training text with a loss mask.

    <s>user<|sep|>What is this?
    <|image_1|></s><s>assistant<|sep|>A lighthouse.</s>

A visitor converts each part to text or a numbered placeholder. Attachments are not inlined: the record holds a
reference to each, and the number of tokens that its placeholder expands to in the model's input.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.expressions import extract_spans, let

# Schema of a content part. `type` is text, image, audio or document; fields that don't apply to it are null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
TURNS_PER_RECORD = 1024
PART_SEPARATOR = "\n"
PLACEHOLDER_START, PLACEHOLDER_END = "<|", "|>"


@dataclass(frozen=True)
class ChatTemplate:
    """The turn delimiters, plus any `reserved` strings that the model also treats as control strings.

    Control strings in a text are escaped with a backslash after the first character: `</s>` becomes `<\\/s>`. Those
    that already have backslashes there get one more, so escaping is reversible. All other text is unchanged.
    """

    turn_start: str = "<s>"
    role_end: str = "<|sep|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        # Without this check, a text could combine with an adjacent marker to form a control string.
        prefixes = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or prefixes & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and none inside that opens another"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (
            self.turn_start,
            self.role_end,
            self.turn_end,
            PLACEHOLDER_START,
            *self.reserved,
        )

    def escape(self, text: Column) -> Column:
        pattern = "|".join(
            rf"{prefix}(?=\\*+(?:{suffixes}))"
            for prefix, suffixes in self._patterns().items()
        )
        return F.regexp_replace(text, pattern, r"$0\\")

    def unescape(self, text: Column) -> Column:
        pattern = "|".join(
            rf"(?<={prefix}\\)(?=\\*+(?:{suffixes}))"
            for prefix, suffixes in self._patterns().items()
        )
        return F.regexp_replace(text, rf"\\(?:{pattern})", "")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted text into the `role` and `text` of each turn. Placeholders stay in the text."""

        def parse_turn(fields: Column) -> Column:
            role = F.substr(fields[0], F.lit(len(self.turn_start) + 1))
            return F.struct(
                self.unescape(role).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        raw_turns = F.array_remove(F.split(formatted, re.escape(self.turn_end)), "")
        return F.transform(
            raw_turns,
            lambda turn: let(F.split(turn, re.escape(self.role_end), 2), parse_turn),
        )

    def read_loss_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped text of each loss span, in order."""
        return F.transform(extract_spans(formatted, loss_spans), self.unescape)

    def _patterns(self) -> dict[str, str]:
        """Map the first character of each control string to a regex alternation of its possible suffixes."""
        return {
            re.escape(prefix): "|".join(
                re.escape(control[1:])
                for control in self.controls
                if control[0] == prefix
            )
            for prefix in dict.fromkeys(control[0] for control in self.controls)
        }


@dataclass(frozen=True)
class PartVisitor:
    """Defines how each type of content part is rendered and how many tokens it expands to.

    The methods build column expressions, so a subclass can support another model without leaving the JVM. Valid sizes
    are not capped. A size that is missing, not positive or too large for a 64-bit token count (including non-finite
    values) falls back to `max_image_tokens`, `max_audio_tokens` or a single page.
    """

    patch_pixels: int = 28
    max_image_tokens: int = 4096
    audio_tokens_per_second: int = 25
    max_audio_tokens: int = 45_000
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return a struct of the part's `type` and either its `text`, or its `uri` and `tokens`."""
        part_type = part["type"]
        return (
            F.when(part_type.isNull() | (part_type == "text"), self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        return piece("text", text=F.coalesce(part["text"], F.lit("")))

    def visit_image(self, part: Column) -> Column:
        n_cols, n_rows = (
            F.ceil(_positive_or_null(part[dim]) / self.patch_pixels)
            for dim in ("width", "height")
        )
        return piece(
            "image",
            uri=part["uri"],
            tokens=F.coalesce(n_cols * n_rows, F.lit(self.max_image_tokens)),
        )

    def visit_audio(self, part: Column) -> Column:
        frames = _positive_or_null(part["seconds"]) * self.audio_tokens_per_second
        tokens = F.when(frames < 2.0**63, F.ceil(frames)).otherwise(
            self.max_audio_tokens
        )
        return piece("audio", uri=part["uri"], tokens=tokens)

    def visit_document(self, part: Column) -> Column:
        pages = F.coalesce(_positive_or_null(part["pages"]), F.lit(1)).cast("long")
        return piece("document", uri=part["uri"], tokens=pages * self.tokens_per_page)

    def visit_unknown(self, part: Column) -> Column:
        return piece("unknown", uri=part["uri"], tokens=F.lit(1))


DEFAULT_TEMPLATE = ChatTemplate()
DEFAULT_VISITOR = PartVisitor()


def piece(
    part_type: str,
    text: Column | None = None,
    uri: Column | None = None,
    tokens: Column | None = None,
) -> Column:
    """Build the struct that visitor methods return: a `text`, or an attachment with its `uri` and `tokens`."""
    return F.struct(
        F.lit(part_type).alias("type"),
        F.lit(text).cast("string").alias("text"),
        F.lit(uri).cast("string").alias("uri"),
        F.lit(tokens).cast("long").alias("tokens"),
    )


def content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part of the given type, such as `content_part("text", text=F.col("message"))`."""
    values = {"type": part_type, **fields}
    return F.struct(
        *(
            F.lit(values.get(name)).cast(sql_type).alias(name)
            for name, sql_type in PART_FIELDS.items()
        )
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    visitor: PartVisitor = DEFAULT_VISITOR,
    turns_per_record: int = TURNS_PER_RECORD,
) -> DataFrame:
    """Build training records from turns (`conv_id`, `turn`, `role`, and `parts`, an array of content parts).

    Columns: `conv_id`, `record`, `n_turns`, `text`, `loss_spans` over the texts of the trained roles, `attachments`
    (`number`, `type`, `uri`, `tokens`, and the span of the placeholder) and `attachment_tokens`. Spans are zero-based,
    end-exclusive code point offsets. Each record covers a range of `turns_per_record` turn numbers, so that a very long
    conversation is spread over many tasks; concatenating its records in order gives the full conversation.

    Turns are sorted by number (nulls last, with a null `record`), then by role and content; duplicate rows are kept. A
    null role, text or parts array is treated as empty, a part without a type as text, and a null `conv_id` as a regular
    conversation. `attachment_tokens` is null if the sum overflows 64 bits. Other columns are ignored.
    """
    record_keys = ("conv_id", "record")
    turn_window = Window.partitionBy(*record_keys).orderBy(
        F.asc_nulls_last("turn"), "role", "visited"
    )
    running_window = (
        Window.partitionBy(*record_keys)
        .orderBy("turn_number", "place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    placeholder = F.format_string(
        f"{PLACEHOLDER_START}%s_%d{PLACEHOLDER_END}", "type", "number"
    )
    pieces = (
        turns.select(
            "conv_id",
            F.floor(F.col("turn") / turns_per_record).alias("record"),
            "turn",
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce(F.transform("parts", visitor.visit), F.array()).alias("visited"),
        )
        .withColumn("turn_number", F.row_number().over(turn_window))
        .select(
            *record_keys,
            "turn_number",
            "role",
            F.posexplode(_render_turn_parts(template)).alias("place", "piece"),
        )
        .select(*record_keys, "turn_number", "role", "place", "piece.*")
        .withColumn("number", F.count("tokens").over(running_window))
        .withColumn("text", F.coalesce("text", placeholder))
        .withColumn("end", F.sum(F.length("text")).over(running_window))
        .withColumn("start", F.col("end") - F.length("text"))
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.struct(*fields))))

    in_loss_mask = (
        F.col("role").isin(*template.trained_roles)
        & (F.col("type") == "text")
        & (F.col("text") != "")
    )
    return pieces.groupBy(*record_keys).agg(
        F.max("turn_number").cast("long").alias("n_turns"),
        F.array_join(collect_sorted(F.lit(True), "start", "text")["text"], "").alias(
            "text"
        ),
        collect_sorted(in_loss_mask, "start", "end").alias("loss_spans"),
        collect_sorted(
            F.col("tokens").isNotNull(),
            "number",
            "type",
            "uri",
            "tokens",
            "start",
            "end",
        ).alias("attachments"),
        F.try_sum(F.coalesce("tokens", F.lit(0))).alias("attachment_tokens"),
    )


def _render_turn_parts(template: ChatTemplate) -> Column:
    """Escape a turn's visited parts and wrap them in the template's markers."""

    def make_marker(*texts: Column | str) -> Column:
        return F.array(piece("marker", text=F.concat(*map(F.lit, texts))))

    def render_part(part: Column, index: Column) -> Column:
        escaped = F.array(part.withField("text", template.escape(part["text"])))
        return F.when(
            index > 0, F.concat(make_marker(PART_SEPARATOR), escaped)
        ).otherwise(escaped)

    return F.concat(
        make_marker(
            template.turn_start, template.escape(F.col("role")), template.role_end
        ),
        F.flatten(F.transform("visited", render_part)),
        make_marker(template.turn_end),
    )


def _positive_or_null(size: Column) -> Column:
    return F.when(size > 0, size)
