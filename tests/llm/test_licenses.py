"""Tests that compare license scanning with brute-force template matching. The license notices are synthetic."""

import random
import re
import textwrap

import pytest

from cellfade.llm.license_templates import TEMPLATES
from cellfade.llm.licenses import scan_licenses
from cellfade.llm.queries import license_report
from tests.llm import corpus
from tests.llm.corpus import generate_text, table
from tests.support.compare import assert_rows

KEYWORDS = {
    "MIT License": "MIT",
    "Apache": "Apache-2.0",
    "GNU": "GPL-3.0",
    "BY-NC": "CC-BY-NC-4.0",
    "rights reserved": "All-Rights-Reserved",
}


def word_bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:]))


TEMPLATE_BIGRAMS = [
    (name, set(word_bigrams(template_text))) for name, template_text in TEMPLATES
]
KNOWN_BIGRAMS = set().union(*(bigrams for _, bigrams in TEMPLATE_BIGRAMS))


def match_templates(bigrams, threshold, max_steps=(4, 1), is_segment=False):
    """Return the best (-dice, -overlap, license) match if it meets the threshold, else recurse into runs of known bigrams."""
    bigram_set, scores = set(bigrams), []
    for name, template_set in TEMPLATE_BIGRAMS:
        size = (
            max(len(bigram_set), len(template_set)) if is_segment else len(bigram_set)
        )
        scores.append(
            (
                -2 * len(bigram_set & template_set) / (size + len(template_set)),
                -len(bigram_set & template_set),
                name,
            )
        )
    if -min(scores)[0] >= threshold:
        return [min(scores)]
    known_mask = "".join("k" if bigram in KNOWN_BIGRAMS else "-" for bigram in bigrams)
    runs = (
        re.finditer(f"k(?:-{{0,{max_steps[0] - 1}}}k)*", known_mask)
        if max_steps
        else ()
    )
    return [
        match
        for run in runs
        for match in match_templates(
            bigrams[slice(*run.span())], threshold, max_steps[1:], True
        )
    ]


def test_detects_all_sample_licenses_without_false_positives(spark, sample, documents):
    rows = license_report(spark, str(sample)).collect()
    actual = {row.doc_id: set(filter(None, row.licenses.split(","))) for row in rows}
    expected = {
        doc_id: {name for keyword, name in KEYWORDS.items() if keyword in text}
        for doc_id, text in documents
    }
    assert actual == expected and any(actual.values())


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_size_pruning_preserves_all_matches(spark, threshold):
    rng, texts = random.Random(0), []
    for _, template_text in TEMPLATES:
        words = [word for word in template_text.split() if rng.random() > 0.04]
        texts.append(
            " ".join(
                [
                    *words[rng.randrange(len(words) // 3 + 1) :],
                    generate_text(1, rng.choice([0, 0, 2, 12])),
                ]
            )
        )
    texts += [
        f" {generate_text(seed, seed % 5)} ".join(
            [generate_text(seed, 40), *rng.sample(texts, 3)]
        )
        for seed in range(60)
    ]
    for row in scan_licenses(
        table(spark, enumerate(texts)), threshold=threshold
    ).collect():
        best_scores = {}
        for negated_dice, _, name in sorted(
            match_templates(word_bigrams(row.text), threshold)
        ):
            best_scores.setdefault(name, -negated_dice)
        assert row.licenses == list(best_scores.items())
        assert (row.license, row.dice) == next(iter(best_scores.items()), (None, 0))


def test_detects_notices_embedded_in_text(spark):
    expected_by_notice = {
        "Released under the MIT License.": ["MIT"],
        "All rights reserved. Released under the MIT License.": [
            "MIT",
            "All-Rights-Reserved",
        ],
        TEMPLATES[0][1]
        .replace("any person", "every soul")
        .replace("publish", "print"): ["MIT"],
        re.sub(r"\s(?=[123]\. |THIS SOFTWARE IS)", "\n\n", TEMPLATES[5][1]): [
            "BSD-3-Clause"
        ],
        "This work is licensed under the Homespun License.": [],
        "We compared the MIT License with the GNU General Public License.": [],
    }
    texts = [
        f"{generate_text(1, 3000)} {notice} {generate_text(2, 3000)}"
        for notice in expected_by_notice
    ]
    rows = scan_licenses(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [[match.license for match in row.licenses] for row in rows] == list(
        expected_by_notice.values()
    )


def test_detects_wrapped_header_and_spelling_variant_in_long_texts(spark):
    header = textwrap.indent(textwrap.fill(TEMPLATES[0][1].upper(), 60), "# ")
    texts = [
        f"# Copyright 2020 Nobody\n#\n{header}\n#\n{generate_text(1, 5000)}",
        f"{generate_text(2, 30_000)}\nlicenced under the apache licence, version 2.0 <https://example.org/terms>\n",
    ]
    result_df = scan_licenses(table(spark, enumerate(texts)))
    assert_rows(
        result_df.select("doc_id", "license", "dice"),
        [(0, "MIT", 1), (1, "Apache-2.0", 1)],
    )


def test_breaks_ties_by_license_name(spark):
    templates = [("b", "free for all"), ("a's", "Free, for all."), ("short", "free")]
    assert_rows(
        scan_licenses(table(spark, [(1, "free for all")]), templates=templates).select(
            "license"
        ),
        [("a's",)],
    )


def test_handles_edge_cases_without_python_udfs_or_shuffle(spark, capsys):
    docs = corpus.with_clashing_columns(
        table(spark, [(None, text) for text in corpus.edge_case_texts() * 2]), "dice"
    )
    result_df = scan_licenses(docs)
    assert_rows(
        result_df.select("license", "dice", "licenses"), [(None, 0, [])] * docs.count()
    )
    assert corpus.keeps_clashing_columns(result_df)
    result_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)


def test_empty_input_or_no_templates(spark):
    assert_rows(scan_licenses(table(spark, [])), [])
    assert_rows(
        scan_licenses(table(spark, [(1, "a b")]), templates=[]),
        [(1, "a b", None, 0, [])],
    )
