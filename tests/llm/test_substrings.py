"""Tests that substring deduplication is exact regardless of count-min sketch estimation error."""

import hashlib
import random

import numpy as np
import pytest

from cellfade.llm import substrings
from cellfade.llm.queries import repeated_passages
from cellfade.llm.substrings import count_min, deduplicate_substrings
from tests.llm import corpus
from tests.llm.corpus import generate_text, split, table
from tests.support.compare import assert_rows
from tests.support.sessions import settings

PASSAGE = generate_text(1, 60)


def assert_matches_reference(result_df, rows, window=13):
    actual = [
        (row.doc_id, row.text, row.n_words, row.n_removed, split(row.kept_text))
        for row in result_df.collect()
    ]
    expected_words = corpus.deduplicate_words(rows, window)
    expected = [
        (*row, len(split(row[1])), len(split(row[1])) - len(words), words)
        for row, words in zip(rows, expected_words)
    ]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_repeated_passages_report_matches_reference(spark, sample, documents):
    expected = [
        (
            doc_id,
            len(split(text)),
            len(split(text)) - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for (doc_id, text), kept_words in zip(
            documents, corpus.deduplicate_words(documents)
        )
    ]
    assert any(0 < row[2] < row[1] for row in expected)
    assert_rows(repeated_passages(spark, str(sample)), expected)


def test_handles_edge_case_rows_and_passthrough_columns(spark):
    texts = [
        *corpus.edge_case_texts(),
        PASSAGE,
        PASSAGE.replace(" ", "\t\n"),
        PASSAGE.upper(),
        "la " * 500,
    ]
    rows = [
        *enumerate(texts * 2, start=-3),
        (None, PASSAGE),
        (None, generate_text(5, 20)),
        *[(-9, generate_text(6, 20))] * 2,
    ]
    docs = corpus.with_clashing_columns(table(spark, rows), "n_words").selectExpr(
        "*", "now() AS at", "array(1) AS one"
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        deduplicated_df = deduplicate_substrings(docs)
        assert_matches_reference(deduplicated_df, rows)
        assert corpus.keeps_clashing_columns(deduplicated_df)


@pytest.mark.parametrize("cells_per_entry", [4, 1])
def test_deduplicates_within_and_across_documents_with_small_blocks(
    spark, monkeypatch, cells_per_entry
):
    monkeypatch.setattr(substrings, "_CELLS_PER_ENTRY", cells_per_entry)
    rng = random.Random(0)
    rows = [
        (rng.randrange(10**12), " ".join(rng.choices("abcde", k=rng.randrange(40)) * 2))
        for _ in range(300)
    ]
    assert_matches_reference(
        deduplicate_substrings(table(spark, rows), window=6, block_bytes=500),
        rows,
        window=6,
    )


@pytest.mark.parametrize(
    "doc_id, other", [(500, "map('a', 1)"), (None, "monotonically_increasing_id()")]
)
def test_distributes_skewed_duplicate_rows_across_partitions(spark, doc_id, other):
    rows = [
        (0, PASSAGE),
        *((k, generate_text(k, 30)) for k in range(2, 99)),
        *[(doc_id, f"{generate_text(-100, 15)} {PASSAGE}")] * 403,
    ]
    rows.append((900, generate_text(-100, 15)))
    deduplicated_df = deduplicate_substrings(
        table(spark, rows).selectExpr("*", f"{other} AS other"), block_bytes=8000
    )
    assert_matches_reference(deduplicated_df, rows)
    partition_counts = (
        deduplicated_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert partition_counts.groupBy().max("count").first()[0] < len(rows) / 4


def test_preserves_whitespace_around_removed_passages(spark):
    rows = [
        (1, f" {PASSAGE}\n"),
        (2, f"Title\n\nIntro {PASSAGE}\nNext  line\n{PASSAGE}"),
        (3, PASSAGE),
        (4, None),
    ]
    expected = [rows[0], (2, "Title\n\nIntro\nNext  line"), (3, ""), (4, None)]
    assert_rows(
        deduplicate_substrings(table(spark, rows)).select("doc_id", "kept_text"),
        expected,
    )


def test_count_min_never_underestimates_and_has_low_false_positive_rate():
    hashes = np.random.default_rng(0).integers(0, 200_000, 20_000).astype(np.uint32)
    counts = np.bincount(hashes)[hashes]
    estimates = count_min(hashes, 4 * len(hashes))
    assert (estimates >= counts).all() and (estimates[counts == 1] > 1).mean() < 0.03


def test_empty_input(spark):
    assert_rows(deduplicate_substrings(table(spark, [])), [])
