"""Tests that benchmark passages are matched exactly and that span offsets refer to the original text."""

import hashlib
import random
from unittest.mock import Mock

import pyarrow as pa
import pytest

from cellfade.llm.decontamination import _Matcher, find_contamination
from cellfade.llm.queries import contamination_report
from tests.llm import corpus
from tests.llm.corpus import generate_text, table
from tests.support.compare import assert_rows

ITEMS_SCHEMA = "item_id bigint, text string"
LONG_ITEM = generate_text(1, 700)
BENCHMARK = [
    (10, LONG_ITEM),
    (9, LONG_ITEM[:400]),
    (9, LONG_ITEM[:400]),
    (2, "Two Words"),
    (None, "x"),
    (4, None),
]
TEXTS = [
    *corpus.edge_case_texts(),
    f"{generate_text(2, 30)} {LONG_ITEM} {generate_text(3, 5)}",
    ",\n".join(LONG_ITEM.split()[195:212]),
    " ".join(LONG_ITEM.split()[300:309]),
    "🔋é TWO... words two-words and two",
    "words",
]


def test_report_matches_reference_implementation(spark, sample, documents):
    items = list(sample.table("benchmark").itertuples(index=False))
    expected = []
    for doc_id, text in documents:
        n_words, hit_positions, item_ids = corpus.contamination(text, items)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(contamination_report(spark, str(sample)), expected)


@pytest.mark.parametrize("automaton_words", [250_000, 300])
def test_edge_cases_with_single_or_multiple_automata(spark, automaton_words):
    docs = corpus.with_clashing_columns(
        table(spark, [(None, text) for text in TEXTS * 2]), "n_hit"
    )
    result_df = find_contamination(
        docs, table(spark, BENCHMARK, ITEMS_SCHEMA), automaton_words=automaton_words
    )
    rows = result_df.collect()
    assert len(rows) == 2 * len(TEXTS) and corpus.keeps_clashing_columns(result_df)
    for row in rows:
        n_words, hit_positions, item_ids = corpus.contamination(row.text, BENCHMARK)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [
            pos for span in row.spans for pos in range(span.first_word, span.end_word)
        ] == hit_positions
    row = next(row for row in rows if row.text == TEXTS[-2])
    assert [row.text[span.start : span.end] for span in row.spans] == [
        "TWO... words two-words"
    ]


def test_matches_questions_and_answers_separately(spark):
    items_df = table(
        spark,
        [(1, "how far", "nine miles")],
        "item_id int, question string, answer string",
    )
    docs = table(spark, [(1, "Nine miles."), (2, "far nine")])
    result_df = find_contamination(
        docs, items_df, item_texts=["question", "answer"], window=2
    )
    assert_rows(result_df.select("doc_id", "n_hit"), [(1, 2), (2, 0)])


def test_prefilter_limits_automaton_input_for_shuffled_benchmark_words():
    words = LONG_ITEM.split()
    matcher = _Matcher([("long", words), ("short", ["yes"]), ("pair", words[:2])], 10)
    matcher.automaton = Mock(wraps=matcher.automaton)
    text = " ".join(
        [
            *random.Random(0).choices(words, k=5000),
            "other",
            *words[100:112],
            "other",
            "yes",
        ]
    )
    assert matcher.scan(pa.array([text]))[0]["item_ids"].as_py() == ["long", "short"]
    assert 13 <= len(matcher.automaton.iter.call_args.args[0]) < 50


@pytest.mark.parametrize("window", [1, 2, 3, 5])
def test_matches_are_contiguous_and_do_not_span_documents(window):
    # Use a tiny vocabulary so that near misses are common in the synthetic texts.
    rng = random.Random(window)
    for _ in range(40):
        items = [
            (item_id, " ".join(rng.choices("abcde", k=rng.randint(1, 8))))
            for item_id in range(rng.randint(1, 3))
        ]
        texts = [
            None,
            *(" ".join(rng.choices("abcdef", k=rng.randint(0, 12))) for _ in range(60)),
        ] * 2
        matcher = _Matcher(
            [(str(item_id), text.split()) for item_id, text in items], window
        )
        for text, result in zip(texts, matcher.scan(pa.array(texts)).to_pylist()):
            hit_positions = [
                pos
                for span in result["spans"]
                for pos in range(span["first_word"], span["end_word"])
            ]
            assert (
                result["n_words"],
                hit_positions,
                result["item_ids"],
            ) == corpus.contamination(text, items, window)


def test_documents_without_words(spark):
    result_df = find_contamination(
        table(spark, [(1, None), (1, ""), (None, "?!")]),
        table(spark, BENCHMARK, ITEMS_SCHEMA),
    )
    assert_rows(
        result_df.drop("text"), [(doc_id, 0, [], [], 0) for doc_id in (1, 1, None)]
    )


def test_empty_tables(spark):
    assert_rows(
        find_contamination(table(spark, []), table(spark, BENCHMARK, ITEMS_SCHEMA)), []
    )
    assert_rows(
        find_contamination(table(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)),
        [(1, "a b", 2, [], [], 0)],
    )
