"""Tests for the toxicity model's held-out accuracy and the term interactions that a linear model cannot learn."""

import random
import zlib

import pytest

from cellfade.llm.queries import toxicity_scores
from cellfade.llm.toxicity import score_toxicity, train_toxicity
from tests.llm import corpus
from tests.llm.corpus import generate_text, table
from tests.support.compare import assert_rows, to_pandas, collect_rows

LABELLED_SCHEMA = "doc_id bigint, text string, toxic int"


def test_classifies_held_out_documents(spark, large):
    scores = to_pandas(toxicity_scores(spark, str(large)))
    assert (
        sorted(scores.doc_id) == sorted(large.table("documents").doc_id)
        and scores.score.between(0, 1).all()
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (scores.predicted == (scores.score >= 0.5)).all()
    positive_rate = (
        scores[scores.held_out]
        .merge(large.table("labels"))
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rate[1] > 0.9 and positive_rate[0] < 0.01


def test_learns_term_interactions_that_linear_model_misses(spark):
    # Synthetic XOR data: each word is toxic with one subject and non-toxic with the other.
    rng, rows = random.Random(0), []
    for doc_id in range(1200):
        word = rng.choice(["rotten", "dense"])
        subject = rng.choice(["martians", "robots"])
        rows.append(
            (
                doc_id,
                f"{word} {generate_text(doc_id, 4)} {subject}",
                int((word == "rotten") == (subject == "robots")),
            )
        )
    train_df = table(spark, rows[:1000], LABELLED_SCHEMA)
    test_df = table(spark, rows[1000:], LABELLED_SCHEMA)

    def compute_accuracy(rank):
        return (
            score_toxicity(test_df, train_toxicity(train_df, train_df, rank=rank))
            .where("predicted = toxic")
            .count()
            / 200
        )

    assert compute_accuracy(rank=8) > 0.98 and compute_accuracy(rank=0) < 0.8


def test_sampled_training_is_order_independent_and_handles_edge_cases(spark):
    rows = [
        (k, f"{generate_text(k, 20)} {'“Dolt!”' * (k % 4 == 0)}", int(k % 4 == 0))
        for k in range(400)
    ]
    rows += [(-k, text, 0) for k, text in enumerate(corpus.edge_case_texts(), 1)] + [
        (None, "a", 1),
        (900, "b", None),
    ]
    docs = corpus.with_clashing_columns(
        table(spark, rows + rows[:9], LABELLED_SCHEMA), "score", "label"
    )
    model, retrained_model = (
        train_toxicity(df, df, max_examples=160) for df in (docs, docs.repartition(5))
    )
    assert (model.machine.weights == retrained_model.machine.weights).all()
    scored_df = score_toxicity(docs, model)
    assert (
        scored_df.where("doc_id < 900 AND predicted != toxic OR score IS NULL").count()
        == 0
    )
    assert scored_df.count() == docs.count() and corpus.keeps_clashing_columns(
        scored_df
    )
    long_docs = table(
        spark,
        [(1, generate_text(7, 20_000) + " dolt" * 2000), (2, generate_text(7, 20_000))],
    )
    assert_rows(
        score_toxicity(long_docs, model).select("doc_id", "predicted"), [(1, 1), (2, 0)]
    )


@pytest.mark.parametrize("labels, predicted", [([], 0), ([0], 0), ([1], 1)])
def test_empty_or_single_class_training_set_gives_constant_predictions(
    spark, labels, predicted
):
    train_df = table(spark, [(1, "a", label) for label in labels], LABELLED_SCHEMA)
    model = train_toxicity(train_df, train_df)
    assert (
        collect_rows(
            score_toxicity(table(spark, [(1, "a"), (2, None)]), model).select(
                "predicted"
            )
        )
        == [(predicted,)] * 2
    )
    assert_rows(score_toxicity(table(spark, []), model), [])
