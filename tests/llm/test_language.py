"""Tests for rank-order language profiles, using a reference implementation and held-out documents."""

import re
import zlib
from collections import Counter

from cellfade.llm.language import identify_language, train_language_profiles
from cellfade.llm.queries import document_languages
from tests.llm import corpus
from tests.llm.corpus import generate_text, table
from tests.support.compare import assert_rows, to_pandas

LABELLED_SCHEMA = "lang string, text string"
LABELLED_TEXTS = [
    ("en", "The weather is fine, and the children are walking through the other town."),
    ("de", "Das Wetter ist schön, und die Kinder gehen durch die andere Stadt."),
    ("ru", "Погода хорошая, и дети идут через другой город."),
    ("zh", "天气很好，孩子们正在穿过另一个城镇。𠀀"),
    ("made-up", generate_text(1, 3000)),
    ("twin", "the weather is fine and the children are walking through the other town"),
]


def top_ngrams(text, size):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def test_accuracy_on_held_out_documents(spark, sample):
    predictions = to_pandas(document_languages(spark, str(sample))).merge(
        sample.table("documents"), validate="1:1"
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (
        len(predictions) == len(sample.table("documents"))
        and predictions.score.between(0, 1).all()
    )
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98


def test_out_of_place_distances_match_reference_implementation(spark):
    reference_profiles = {lang: top_ngrams(text, 120) for lang, text in LABELLED_TEXTS}
    texts = [
        "ANOTHER child",
        "schöne Städte",
        "хороший 4 город",
        "孩子𠀀",
        generate_text(2, 40_000),
        "ǂ",
    ]
    expected = []
    for text in texts:
        doc_ngrams = top_ngrams(text, 50)
        distance, lang = min(
            (
                sum(
                    abs(profile.index(ngram) - rank) if ngram in profile else 120
                    for rank, ngram in enumerate(doc_ngrams)
                ),
                lang,
            )
            for lang, profile in reference_profiles.items()
        )
        expected.append((text, lang, 1 - distance / (120 * len(doc_ngrams))))
    assert [lang for _, lang, _ in expected] == [
        "en",
        "de",
        "ru",
        "zh",
        "made-up",
        "de",
    ]
    trained_profiles = train_language_profiles(
        table(
            spark,
            [*LABELLED_TEXTS, (None, "child"), ("xx", None), ("yy", "42")],
            LABELLED_SCHEMA,
        ),
        size=120,
    )
    assert_rows(
        identify_language(
            table(spark, zip(texts), "text string"), trained_profiles, size=50
        ),
        expected,
    )


def test_handles_edge_case_texts_and_clashing_columns(spark):
    docs = corpus.with_clashing_columns(
        table(spark, [(None, text) for text in corpus.edge_case_texts() * 2]), "score"
    )
    result_df = identify_language(
        docs, train_language_profiles(table(spark, LABELLED_TEXTS, LABELLED_SCHEMA))
    )
    for row in result_df.collect():
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, row.text or ""))
        ) and 0 <= row.score <= 1
    assert corpus.keeps_clashing_columns(result_df)


def test_empty_tables(spark):
    empty_profiles = train_language_profiles(table(spark, [], LABELLED_SCHEMA))
    assert_rows(
        identify_language(table(spark, [(1, "word")]), empty_profiles),
        [(1, "word", "und", 0)],
    )
    assert_rows(identify_language(table(spark, []), empty_profiles), [])
