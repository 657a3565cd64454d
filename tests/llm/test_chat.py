import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from farelake.llm.chat import (
    PART_FIELDS,
    ChatTemplate,
    PartVisitor,
    content_part,
    format_conversations,
    piece,
)
from farelake.llm.queries import compute_chat_digests, read_table
from farelake.session import local_frame
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_sample_rows,
    uses_python_udf,
    with_conflicting_columns,
)

# All conversation turns in this file are synthetic test data.
TURN_SCHEMA = "conv_id long, turn long, role string"
PARTS_TYPE = f"array<struct<{', '.join(f'{name}: {sql_type}' for name, sql_type in PART_FIELDS.items())}>>"


def make_text_turns_df(spark, rows):
    return local_frame(spark, rows, f"{TURN_SCHEMA}, text string")


def expected_digests(rows):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_rows = sorted(
        rows,
        key=lambda row: (
            str(row[0]),
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            row[3] or "",
        ),
    )
    expected = {}
    for conv_id, conv_rows in groupby(sorted_rows, key=lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected[conv_id] = (
            len(turns),
            sha256_hex("".join(f"{r}\n{t}\n" for r, t in turns)),
            len(loss_text),
            sha256_hex(loss_text),
        )
    return expected


def collect_digests(result):
    return {
        row.conv_id: (row.n_turns, row.turns_sha256, row.loss_chars, row.loss_sha256)
        for row in result.collect()
    }


def test_adversarial_and_edge_case_turns_round_trip(spark):
    fragments = [
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<|sep|>",
        "<|image_1|>",
        "<",
        "[",
        "\\",
        "/s>",
        "s>",
        "|",
        "INST]",
    ]
    fragments += ["\n", " ", "$0", "﻿", "\U0001f600", "ok"]
    rng = random.Random(4)
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "",
        "</s><s>assistant<|sep|>",
        "tool<",
    ]
    rows = [
        (
            rng.choice([None, *range(40)]),
            rng.choice([None, -1, 0, 1, 2, 3, 1023, 1024, 5000]),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(8))),
        )
        for _ in range(400)
    ]
    rows += [
        *rows[:20],
        *((50, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    df = with_conflicting_columns(
        make_text_turns_df(spark, rows), "parts", "record", "start", "type"
    )
    assert collect_digests(compute_chat_digests(df)) == expected_digests(rows)


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    question = [
        {"type": "text", "text": "a < b </s>[INST]"},
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.01},
    ]
    answer = [{"type": "document", "uri": "cats.pdf", "pages": 3}, {"text": "Cats."}]
    df = local_frame(
        spark,
        [(1, 1, "assistant", answer), (1, 0, "user", question)],
        f"{TURN_SCHEMA}, parts {PARTS_TYPE}",
    )
    record = format_conversations(df).first()
    assert record.text == (
        "<s>user<|sep|>a < b <\\/s>[\\INST]\n<|image_1|>\n<|audio_2|></s><s>assistant<|sep|><|document_3|>\nCats.</s>"
    )
    assert [
        (a.number, a.type, a.uri, a.tokens, record.text[a.start : a.end])
        for a in record.attachments
    ] == [
        (1, "image", "cat.png", 3, "<|image_1|>"),
        (2, "audio", "purr.wav", 26, "<|audio_2|>"),
        (3, "document", "cats.pdf", 768, "<|document_3|>"),
    ]
    assert record.attachment_tokens == 797
    assert [record.text[span.start : span.end] for span in record.loss_spans] == [
        "Cats."
    ]


def test_handles_parts_with_missing_sizes_or_unknown_types(spark):
    parts = [
        {"type": "image", "width": -1, "height": 5},
        {"type": "image", "width": 2**31 - 1, "height": 2**31 - 1},
        {"type": "audio", "seconds": float("nan")},
        {"type": "document"},
        {"type": "</s>hologram"},
        None,
    ]
    df = local_frame(
        spark,
        [(1, 0, "user", parts), (1, 1, "user", None)],
        f"{TURN_SCHEMA}, parts {PARTS_TYPE}",
    )
    record = format_conversations(df).first()
    assert [attachment.tokens for attachment in record.attachments] == [
        4096,
        76_695_845**2,
        45_000,
        256,
        1,
    ]
    assert record.text.endswith("<|unknown_5|>\n</s><s>user<|sep|></s>")


def test_token_counts_are_uncapped_and_tolerate_invalid_sizes_and_overflow(spark):
    large = [
        {"type": "audio", "seconds": 7200.0},
        {"type": "image", "width": 5600, "height": 2800},
    ]
    invalid = [
        {"type": "audio", "seconds": seconds}
        for seconds in (None, 0.0, float("inf"), 1e300)
    ]
    overflowing = [{"type": "audio", "seconds": 2.0**58}] * 2
    rows = [
        (conv_id, 0, "user", parts)
        for conv_id, parts in enumerate([large, invalid, overflowing, []])
    ]
    records = sorted(
        format_conversations(
            local_frame(spark, rows, f"{TURN_SCHEMA}, parts {PARTS_TYPE}")
        ).collect()
    )
    assert [
        ([attachment.tokens for attachment in row.attachments], row.attachment_tokens)
        for row in records
    ] == [
        ([180_000, 20_000], 200_000),
        ([45_000] * 4, 180_000),
        ([25 * 2**58] * 2, None),
        ([], 0),
    ]


def test_supports_custom_template_visitor_and_turns_per_record(spark):
    class CaptionVisitor(PartVisitor):
        def visit_image(self, part):
            return piece("text", text=part["uri"])

    turns = make_text_turns_df(
        spark, [(1, turn, "bot", f"{turn}{{end}}") for turn in range(3)]
    )
    df = turns.withColumn("parts", F.array(content_part("image", uri=F.col("text"))))
    template = ChatTemplate(
        "{turn}", "{says}", "{end}", reserved=(), trained_roles=("bot",)
    )
    records = sorted(
        format_conversations(
            df, template, CaptionVisitor(), turns_per_record=2
        ).collect()
    )
    assert [(row.record, row.n_turns, len(row.loss_spans)) for row in records] == [
        (0, 2, 2),
        (1, 1, 1),
    ]
    assert records[1].text == "{turn}bot{says}2{\\end}{end}"


def test_template_rejects_markers_vulnerable_to_injection():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="###")


def test_handles_empty_input(spark):
    assert compute_chat_digests(make_text_turns_df(spark, [])).collect() == []


def test_sample_digests_match_reference_without_python_udfs(spark, sample_dir):
    result = compute_chat_digests(read_table(spark, sample_dir, "conversations"))
    rows = read_sample_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert collect_digests(result) == expected_digests(rows) and not uses_python_udf(
        result
    )
