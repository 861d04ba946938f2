"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise interactions in addition to per-term weights. It can therefore learn that an insult and a
group name are toxic together even if neither is toxic alone, an interaction that a linear model cannot express.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfade.llm.columns import literal_col, text_of, expand_struct
from cellfade.llm.factorization import FactorizationMachine, SparseRows
from cellfade.llm.words import ALPHANUMERIC, Words, to_list_array, mix64, make_text_udf
from cellfade.sources.workspace import materialize

# Word prefixes of these byte lengths are also used as terms, so that inflected forms share features.
_STEM_BYTES = (5, 7)

# Prior standard deviations for the weight of a highly predictive term and for the latent factors of a frequent term.
_WEIGHT_PRIOR_SCALE = 30.0
_FACTOR_PRIOR_SCALE = 1.0

_FEATURES_SCHEMA = "columns array<smallint>, values array<float>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization machine and its vocabulary of hashed ``terms``, in the same order as its weights."""

    terms: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            self.machine.probabilities(_extract_features(texts, self.terms))
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = 20_000,
    max_terms: int = 2048,
    rank: int = 8,
    seed: int = 0,
) -> ToxicityModel:
    """Train a toxicity model on the documents labeled 0 or 1 in ``labels``.

    Samples up to ``max_examples`` documents by id hash, with each class capped at half that limit. Spark counts their
    terms and selects up to ``max_terms``: the most predictive ones, plus the most frequent ones, which may matter only
    in interactions. At most ``max_examples * max_terms`` feature values are therefore collected to the driver.
    ``rank`` is the number of latent factors per term, and 0 gives a linear model.

    Null ids, null labels and labels with no matching document are ignored. Documents are deduplicated by id, taking the
    maximum label and the minimum text. If only one class is present, the model always predicts that class; with no
    examples, it always predicts non-toxic.
    """
    if max_examples < 2 or not 0 < max_terms < 1 << 15:
        raise ValueError(
            "max_examples must be at least 2, and max_terms from 1 to 32767"
        )
    texts = docs.select(
        literal_col(doc_id).alias("id"), _to_valid_utf8(text).alias("text")
    )
    valid_labels = labels.select(
        literal_col(doc_id).alias("id"), literal_col(label).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    valid_labels = (
        valid_labels.groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    strata = [
        valid_labels.filter(F.col("label") == value).orderBy(
            F.xxhash64("id", F.lit(seed)), "id"
        )
        for value in (0, 1)
    ]
    sampled_labels = (
        strata[0].limit(max_examples // 2).union(strata[1].limit(max_examples // 2))
    )
    sample = materialize(
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    n_examples, n_toxic = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_toxic in (0, n_examples):
        bias = math.log(n_examples + 2) * (1 if n_toxic else -1)
        return ToxicityModel(
            np.zeros(0, np.int64),
            FactorizationMachine(bias, np.zeros(0), np.zeros((0, rank))),
        )

    terms, prior_scales = _select_terms(sample, n_examples, n_toxic, max_terms)
    features_udf = make_text_udf(
        lambda batch: _sparse_rows_to_arrow(_extract_features(batch, terms)),
        _FEATURES_SCHEMA,
    )
    table = (
        sample.select("id", "label", features_udf("text").alias("row"))
        .select("id", "label", "row.*")
        .toArrow()
    )
    table = table.sort_by("id")
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    features = SparseRows.of(
        pc.list_value_length(table["columns"]).to_numpy(), columns, values, len(terms)
    )
    return ToxicityModel(
        terms,
        FactorizationMachine.fit(
            features, table["label"].to_numpy(), prior_scales, rank, seed
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, text: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add a document-level toxicity ``score`` in [0, 1] and ``predicted`` (1 if ``score >= threshold``, else 0).

    The score depends only on the text. Null and empty texts are scored as having no known terms. Rows are scored
    independently, without a shuffle. Empty input produces empty output. Other columns pass through unless their names
    collide with an added column.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = make_text_udf(lambda texts: broadcast_model.value.scores(texts), "double")(
        _to_valid_utf8(text)
    )
    return expand_struct(
        docs,
        F.struct(
            score.alias("score"), (score >= threshold).cast("int").alias("predicted")
        ),
    )


def _to_valid_utf8(text_col: str) -> Column:
    return F.make_valid_utf8(text_of(text_col))


def _select_terms(
    sample: DataFrame, n_examples: int, n_toxic: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected terms and the prior standard deviations of each term's weight and latent factors.

    Terms are scored by the G-test statistic of term presence against the label. Across many terms, the largest score
    expected by chance is about ``2 * log(n_terms)``, so weights are shrunk toward zero unless their score exceeds that.
    """
    doc_terms = sample.select(
        "label",
        F.explode(make_text_udf(_distinct_terms, "array<bigint>")("text")).alias(
            "term"
        ),
    )
    term_stats = (
        doc_terms.groupBy("term")
        .agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
        .filter("n > 1")
    )
    doc_freq, toxic_freq = F.col("n"), F.col("toxic")
    contingency_cells = [
        (toxic_freq, doc_freq, n_toxic),
        (doc_freq - toxic_freq, doc_freq, n_examples - n_toxic),
    ]
    contingency_cells += [
        (class_total - observed, n_examples - doc_freq, class_total)
        for observed, _, class_total in contingency_cells
    ]
    g_statistic = 2 * sum(
        F.when(
            observed > 0,
            observed * F.log(observed / row_total * (n_examples / class_total)),
        ).otherwise(0)
        for observed, row_total, class_total in contingency_cells
    )
    term_stats = materialize(
        term_stats.select("term", "n", g_statistic.alias("evidence"))
    )
    frequent_terms = term_stats.orderBy(F.desc("n"), "term").limit(max_terms // 4)
    predictive_terms = term_stats.orderBy(F.desc("evidence"), "term").limit(
        max_terms - max_terms // 4
    )
    table = predictive_terms.union(frequent_terms).toArrow()
    terms, indices = np.unique(table["term"].to_numpy(), return_index=True)
    strength = (
        table["evidence"].to_numpy()[indices] / (2 * math.log(term_stats.count() + 2))
    ) ** 3
    return terms, np.column_stack(
        [
            _WEIGHT_PRIOR_SCALE * strength / (1 + strength),
            np.full(len(terms), _FACTOR_PRIOR_SCALE),
        ]
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of each term occurrence, and the word count of each text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = Words.of(normalized, ALPHANUMERIC)
    text_indices = [words.owners]
    hashes = [words.hashes()]
    for length in _STEM_BYTES:
        long_words = np.flatnonzero(words.ends - words.starts > length)
        text_indices.append(text_indices[0][long_words])
        hashes.append(mix64(words.read(words.starts[long_words], length), -length))
    return (
        np.concatenate(text_indices),
        np.concatenate(hashes).view(np.int64),
        words.counts,
    )


def _distinct_terms(texts: pa.Array) -> pa.ListArray:
    text_indices, hashes, _ = _extract_terms(texts)
    unique_hashes, term_indices = np.unique(hashes, return_inverse=True)
    text_indices, term_indices = np.divmod(
        np.unique(text_indices * len(unique_hashes) + term_indices),
        max(len(unique_hashes), 1),
    )
    return to_list_array(
        unique_hashes[term_indices],
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def _extract_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Return a sparse row per text with ``sqrt(term count / word count)`` for each of ``terms``."""
    text_indices, hashes, n_words = _extract_terms(texts)
    columns = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    flat_indices, counts = np.unique(
        (text_indices * len(terms) + columns)[columns >= 0], return_counts=True
    )
    text_indices, columns = np.divmod(flat_indices, max(len(terms), 1))
    lengths = np.bincount(text_indices, minlength=len(texts))
    return SparseRows.of(
        lengths, columns, np.sqrt(counts / n_words[text_indices]), len(terms)
    )


def _sparse_rows_to_arrow(rows: SparseRows) -> pa.StructArray:
    fields = [
        to_list_array(rows.columns.astype(np.int16), rows.bounds),
        to_list_array(rows.values.astype(np.float32), rows.bounds),
    ]
    return pa.StructArray.from_arrays(fields, ["columns", "values"])
