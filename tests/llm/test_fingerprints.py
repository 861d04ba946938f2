"""Tests that compare bottom-k sketches with the exact shingle sets they approximate."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellfade.llm import fingerprints
from cellfade.llm.fingerprints import (
    estimate_containment,
    fingerprint_documents,
    merge,
    merge_sketches,
    estimate_jaccard,
    sketch,
)
from tests.llm import corpus
from tests.llm.corpus import generate_text, table
from tests.support.compare import assert_rows, collect_rows

UNBOUNDED_K = 10**6


def shingles(text):
    words = corpus.split((text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def compute_similarities(spark, pairs, k=fingerprints.SKETCH_SIZE):
    sketches_df = table(spark, pairs, "a string, b string").select(
        *(sketch(F.col(name), k).alias(name) for name in "ab")
    )
    return sketches_df.select(
        estimate_jaccard(sketches_df.a, sketches_df.b, k),
        estimate_containment(sketches_df.a, sketches_df.b, k),
    )


@pytest.mark.parametrize("k, tolerance", [(UNBOUNDED_K, 1e-12), (256, 0.05), (64, 0.1)])
def test_similarity_estimates_are_within_tolerance(spark, k, tolerance):
    pairs = [
        (
            generate_text(n, 1000),
            f"{generate_text(n, 25 * n)} {generate_text(-n - 100, 400)}",
        )
        for n in range(40)
    ]
    shingle_sets = [tuple(map(shingles, pair)) for pair in pairs]
    expected = [(len(a & b) / len(a | b), len(a & b) / len(a)) for a, b in shingle_sets]
    errors = np.array(collect_rows(compute_similarities(spark, pairs, k))) - expected
    assert (
        np.sqrt((errors**2).mean()) < tolerance and abs(errors.mean()) < tolerance / 3
    )


def test_empty_short_and_identical_texts(spark):
    pairs = [
        ("", " "),
        ("", "a"),
        ("a", ""),
        ("A  b", "a b"),
        ("a b", "b a"),
        (generate_text(1, 900), generate_text(1, 900)),
    ]
    assert_rows(
        compute_similarities(spark, pairs),
        [(1, 1), (0, 1), (0, 0), (1, 1), (0, 0), (1, 1)],
    )


def test_handles_edge_cases_without_python_udfs(spark, capsys):
    docs = corpus.with_clashing_columns(
        table(spark, [(None, text) for text in corpus.edge_case_texts() * 2]), "sketch"
    )
    result_df = fingerprint_documents(docs)
    for row in result_df.collect():
        n_shingles = len(shingles(row.text))
        assert row.sketch == sorted(set(row.sketch)) and len(row.sketch) == min(
            n_shingles, 64
        )
        assert row.n_shingles == pytest.approx(
            n_shingles, rel=0 if n_shingles < 64 else 0.4
        )
    assert corpus.keeps_clashing_columns(result_df)
    result_df.explain()
    assert not any(
        keyword in capsys.readouterr().out for keyword in ("Python", "Exchange")
    )


def test_merged_sketches_equal_sketch_of_union(spark):
    parts_df = table(
        spark,
        [
            (1, generate_text(1, 300)),
            (1, generate_text(1, 200)),
            (1, generate_text(2, 40)),
            (None, "a"),
            (2, None),
        ],
    )
    part_hashes = [
        hashes
        for (hashes,) in parts_df.filter("doc_id = 1")
        .select(sketch(parts_df.text, UNBOUNDED_K))
        .collect()
    ]
    expected = sorted({value for hashes in part_hashes for value in hashes})[:64]
    merged = dict(merge_sketches(fingerprint_documents(parts_df), ["doc_id"]).collect())
    assert (merged[1], len(merged[None]), merged[2]) == (expected, 1, [])
    merged_pair = merge(
        sketch(F.lit(generate_text(1, 300))), sketch(F.lit(generate_text(2, 40)))
    )
    assert spark.range(1).select(merged_pair).first()[0] == expected


def test_empty_input(spark):
    assert_rows(merge_sketches(fingerprint_documents(table(spark, [])), ["doc_id"]), [])
