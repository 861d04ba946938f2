"""Tests for normalizing chat layouts to canonical turns and for round-trip formatting. All turns are synthetic."""

import json
import random

import pytest

from cellfade.llm.chat import ChatTemplate, format_conversations
from cellfade.llm.chat_layouts import Layout, Messages, Turn, normalize_turns
from tests.llm import corpus
from tests.llm.corpus import table
from tests.support.compare import assert_rows, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
QA_TURNS = [("user", "Q"), ("assistant", "A")]
RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"role": "assistant", "content": "A"},
            ]
        },
        "messages",
        QA_TURNS,
    ),
    (
        {
            "messages": [
                {"role": None, "content": [{"text": "a"}, {"image": 1}, {"text": "b"}]}
            ]
        },
        "messages",
        [("", "ab")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "conversations",
        QA_TURNS,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "A"}]}]},
        "contents",
        QA_TURNS[1:],
    ),
    (
        {"instruction": "Q", "input": "", "output": "A", "meta": {"id": 1}},
        "instruction",
        QA_TURNS,
    ),
    (
        {"instruction": "Q", "input": "x", "output": None},
        "instruction",
        [("user", "Q\n\nx"), ("assistant", "")],
    ),
    (
        {"completion": "A", "system": "S", "prompt": "Q"},
        "completion",
        [("system", "S"), *QA_TURNS],
    ),
    (
        {"question": "\ud800", "answer": 42},
        "question",
        [("user", "?"), ("assistant", "42")],
    ),
    ({"role": "user", "text": "Q"}, "turn", QA_TURNS[:1]),
    ({"title": "Q"}, None, None),
    ({"messages": []}, None, None),
]


def convert_records(spark, json_records, **options):
    return normalize_turns(table(spark, zip(json_records), "record string"), **options)


def test_normalizes_each_layout_to_canonical_turns(spark):
    result_df = convert_records(
        spark, [json.dumps(record) for record, _, _ in RECORDS]
    ).drop("schema_fingerprint")
    assert result_df.collect() == [
        (json.dumps(record), *expected) for record, *expected in RECORDS
    ]


def test_schema_fingerprint_depends_only_on_field_paths(spark):
    valid_records = [
        '{"a": [{"b": 1}], "c": 2}',
        '{"c": null, "a": [{"b": "x"}, {"b": 2}]}',
        '{"a": {"b": 1}, "c": 2}',
    ]
    invalid_records = [None, "", "{", "[1]", "[" * 100_000]
    baseline, same, different, *invalid = collect_rows(
        convert_records(spark, valid_records + invalid_records).select(
            "schema_fingerprint"
        )
    )
    assert baseline == same != different and invalid == [(None,)] * len(invalid_records)


def test_supports_custom_layout_with_nested_structs(spark):
    layout = Layout(
        "ticket",
        (Turn("user", ("ticket.body",)), Messages("ticket.log[]", "by.kind", "note")),
    )
    log_expr = "array(struct(struct('assistant' AS kind) AS by, 'A' AS note))"
    record_expr = f"struct(struct('Q' AS body, {log_expr} AS log) AS ticket)"
    records_df = corpus.with_clashing_columns(
        spark.range(2).selectExpr(f"{record_expr} AS record"), "layout"
    )
    result_df = normalize_turns(records_df, layouts=[layout])
    assert result_df.select("layout", "turns").collect() == [("ticket", QA_TURNS)] * 2
    assert corpus.keeps_clashing_columns(result_df)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|end|>")]
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(0)
    fragments = [
        "\\",
        "s",
        "b",
        "e",
        "n",
        "\n",
        "<",
        ">",
        "🔋",
        template.begin,
        template.end,
    ]
    texts = [
        *corpus.edge_case_texts(),
        *("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)),
    ]
    roles = ["user", "assistant", "assistant", None, f"a\n{template.end}\\"]
    rows = [
        (*map(rng.choice, ([None, 1, 1, 2], [None, *range(-9, 40)], roles)), text)
        for text in texts
    ]
    rows += rows[:50]
    turns_df = corpus.with_clashing_columns(
        table(spark, rows, TURNS_SCHEMA), "place", "stretch"
    )
    parts_df = format_conversations(turns_df, template, turns_per_part=16)
    parsed = template.read_turns(parts_df.formatted), template.read_loss_text(
        parts_df.formatted, parts_df.loss_spans
    )
    parts = (
        parts_df.select("*", parsed[0].alias("turns"), parsed[1].alias("loss"))
        .orderBy("part")
        .collect()
    )
    assert all(
        part.formatted.count(template.end) == part.n_turns <= 16 for part in parts
    )
    for conv_id in (None, 1, 2):
        expected = sorted(
            (pos is None, pos or 0, role or "", text or "")
            for key, pos, role, text in rows
            if key == conv_id
        )
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [tuple(turn) for part in conv_parts for turn in part.turns] == [
            turn[2:] for turn in expected
        ]
        assert "".join(part.loss for part in conv_parts) == "".join(
            text for *_, role, text in expected if role == "assistant"
        )


def test_formatted_text_and_loss_mask(spark):
    parts_df = format_conversations(
        table(
            spark, [(1, 1, "assistant", "é</turn>"), (1, 0, "user", "Q")], TURNS_SCHEMA
        )
    )
    expected = "<turn>user\nQ</turn>\n<turn>assistant\né\\e</turn>\n"
    assert_rows(
        parts_df.select("formatted", "loss_spans.start", "loss_spans.end"),
        [(expected, [36], [39])],
    )


def test_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate("##", "###")


def test_empty_input(spark):
    assert_rows(format_conversations(table(spark, [], TURNS_SCHEMA)), [])
    assert_rows(convert_records(spark, []), [])
