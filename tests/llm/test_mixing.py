"""Tests for weighted budget allocation and hash-threshold sampling, checked against a sort-based reference."""

import random

import pytest
from pyspark.sql import functions as F

from cellfade.llm import mixing
from cellfade.llm.joins import MAX_BROADCAST_BYTES_KEY
from cellfade.llm.mixing import (
    compute_budget_thresholds,
    document_hash,
    mix_sources,
    explode_copies,
    allocate_budget,
    word_count,
)
from cellfade.llm.queries import source_mix, weighted_mix
from tests.llm import corpus
from tests.llm.corpus import table
from tests.support.compare import assert_rows, to_pandas
from tests.support.sessions import settings

SIZED = "doc_id bigint, source string, size bigint"
TARGETS = "source string, target double"


def test_source_mix_meets_targets_on_sample_data(spark, sample, documents):
    mix = to_pandas(source_mix(spark, str(sample)))
    assert dict(zip(mix.doc_id, mix["size"])) == {
        doc_id: len(corpus.split(text)) for doc_id, text in documents
    }
    assert (mix.taken <= 2 * mix["size"]).all()
    sources = mix.groupby("source").agg(
        size=("size", "sum"),
        largest=("size", "max"),
        target=("target", "first"),
        taken=("taken", "sum"),
    )
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources.largest / 2).all()
    target_per_weight = sources.target / ([3, 1, 2] * len(sources))[: len(sources)]
    is_below_cap = sources.target < 2 * sources["size"]
    assert list(target_per_weight[is_below_cap]) == pytest.approx(
        [target_per_weight.max()] * is_below_cap.sum()
    )


@pytest.mark.parametrize(
    "budget, targets",
    [(50, [20, 10, 20]), (400, [20, 180, 200]), (9e9, [20, 2000, 200])],
)
def test_redistributes_excess_budget_from_capped_sources(spark, budget, targets):
    rows = [(10, 3), (1000, 1), (100, 2), (0, 5), (50, None)]
    allocated_df = allocate_budget(
        table(spark, rows, "source_size bigint, weight int"), budget, max_epochs=2
    )
    assert_rows(
        allocated_df, [(*row, target) for row, target in zip(rows, [*targets, 0, 0])]
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_refined_thresholds_match_sort_and_yield_nested_samples(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 6)
    rng = random.Random(0)
    docs = table(
        spark,
        [
            (k, rng.choice(["hot", "hot", None]), rng.randrange(1, 50))
            for k in range(3000)
        ],
        SIZED,
    )
    copy_counts = []
    for target in (5_000.3, 30_000.3):
        with settings(spark, {MAX_BROADCAST_BYTES_KEY: broadcast_bytes}):
            mixed_df = mix_sources(
                docs.repartition(3),
                table(spark, [("hot", target), (None, target)], TARGETS),
            )
            mix = to_pandas(
                mixed_df.withColumn(
                    "lot", F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 1)
                )
            )
        for _, group in mix.sort_values("lot").groupby("source", dropna=False):
            epochs, remainder = divmod(target, group["size"].sum())
            assert list(group.copies) == list(
                epochs + (group["size"].cumsum() - group["size"] / 2 <= remainder)
            )
        copy_counts.append(mix.set_index("doc_id").copies.sort_index())
    assert (copy_counts[0] <= copy_counts[1]).all()


def test_computes_thresholds_for_multiple_budgets_in_one_call(spark):
    df = (
        spark.range(50_000)
        .selectExpr("id", "'a' AS source", "1 AS size")
        .withColumn("hash", document_hash("id"))
    )
    budget_sizes = [0, 1, 2, 700, 49_999]
    budgets = table(
        spark,
        [("a", n) for n in (*budget_sizes, 700, 50_000)],
        "source string, budget int",
    )
    actual = sorted(compute_budget_thresholds(df, budgets).collect())
    hashes = to_pandas(df)["hash"]
    assert (
        [row.budget for row in actual]
        == [(hashes < row.threshold).sum() for row in actual]
        == budget_sizes
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "empty", 0),
        (2, "unasked", 5),
        (3, "twice", None),
        (4, "twice", 4),
        *[(None, "same", 10)] * 2,
    ]
    docs = corpus.with_clashing_columns(table(spark, rows, SIZED), "copies", "target")
    targets = [
        ("empty", 9),
        ("twice", 4),
        ("twice", 4),
        ("same", 11),
        ("absent", 1),
        (None, None),
    ]
    mixed_df = mix_sources(docs, table(spark, targets, TARGETS))
    assert_rows(
        mixed_df.select("doc_id", "copies"),
        [(1, 0), (2, 0), (3, 2), (4, 2), (None, 1), (None, 1)],
    )
    assert_rows(
        explode_copies(mixed_df).select("doc_id", "epoch"),
        [(3, 0), (3, 1), (4, 0), (4, 1), (None, 0), (None, 0)],
    )
    assert corpus.keeps_clashing_columns(mixed_df)


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    docs = table(
        spark,
        [(k, source, 90) for k, source in enumerate(["B", "a", "～", "🔋", None])],
        SIZED,
    )
    expected = [("B", 180), ("a", 78.75), ("～", 157.5), ("🔋", 180), (None, 78.75)]
    assert_rows(weighted_mix(docs).select("source", "target"), expected)


def test_word_count_handles_edge_case_texts(spark):
    docs = table(spark, enumerate(corpus.edge_case_texts()))
    expected = enumerate(len(corpus.split(text)) for text in corpus.edge_case_texts())
    assert_rows(docs.select("doc_id", word_count(docs.text)), expected)


def test_empty_input(spark):
    assert_rows(weighted_mix(table(spark, [], SIZED)), [])
