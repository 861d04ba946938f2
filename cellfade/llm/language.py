"""Language identification using rank-order character n-gram profiles and the out-of-place distance."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellfade.errors import InputError
from cellfade.llm.columns import literal_col, text_of, expand_struct
from cellfade.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
    make_text_udf,
)

UNDETERMINED = "und"

# Cap the number of languages because the profiles are broadcast.
MAX_LANGUAGES = 1000

# An n-gram of up to three code points is packed into one integer, using 21 bits per code point.
_BITS_PER_CHAR = 21
_SPACE = ord(" ")
_CHARS_PER_CHUNK = 1 << 18
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageProfiles:
    """The most frequent n-grams of each language, as parallel arrays in ascending order of ``grams``."""

    languages: tuple[str, ...]
    size: int
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray

    def distances(self, top_ngrams: np.ndarray) -> np.ndarray:
        """Return the out-of-place distance from ranked n-grams to each language. A missing n-gram costs ``size``."""
        starts, ends = np.searchsorted(self.grams, [top_ngrams, top_ngrams + 1])
        entries = concat_ranges(starts, ends - starts)
        rank_diffs = np.abs(
            self.ranks[entries] - np.repeat(np.arange(len(top_ngrams)), ends - starts)
        )
        similarity = np.bincount(
            self.owners[entries],
            np.maximum(self.size - rank_diffs, 0),
            len(self.languages),
        )
        return self.size * len(top_ngrams) - similarity


def train_language_profiles(
    docs: DataFrame, *, text: str = "text", lang: str = "lang", size: int = 1000
) -> LanguageProfiles:
    """Count n-grams over the full text of labelled documents and keep the ``size`` most frequent per language.

    N-grams are one to three characters long and taken from lower-cased words padded with a space on each side.
    Frequency ties are broken by shorter length, then by code point. Duplicate rows are counted. Rows with a null
    language or no letters are ignored.
    """
    labelled = docs.select(
        literal_col(lang).cast("string").alias("lang"),
        F.make_valid_utf8(text_of(text)).alias("text"),
    )
    partial_counts = labelled.filter("lang IS NOT NULL").mapInArrow(
        _count_ngrams_by_language, "lang string, gram bigint, n bigint"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top_ngrams = counts.select("lang", "gram", rank.alias("rank")).filter(
        F.col("rank") <= size
    )
    table = top_ngrams.limit(MAX_LANGUAGES * size + 1).toArrow().sort_by("gram")
    languages = sorted(set(table["lang"].to_pylist()))
    if len(languages) > MAX_LANGUAGES:
        raise InputError(f"{lang} has more than {MAX_LANGUAGES} distinct values")
    lang_ids = pc.index_in(
        table["lang"], pa.array(languages, table["lang"].type)
    ).to_numpy()
    return LanguageProfiles(
        tuple(languages),
        size,
        table["gram"].to_numpy(),
        lang_ids,
        table["rank"].to_numpy() - 1,
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, *, text: str = "text", size: int = 400
) -> DataFrame:
    """Add ``lang_pred``, the language closest to the full text's ``size`` most frequent n-grams, and its ``score``.

    The score is 1 - distance / maximum possible distance. Ties are broken by language name. Texts that are null or have
    no letters get ``und`` with score 0, as do all texts if ``profiles`` has no languages.
    Rows are processed independently, without a shuffle. Empty input yields empty output. Existing columns are preserved
    unless they share a name with an output column.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    predict_udf = make_text_udf(
        lambda texts: _predict(texts, broadcast_profiles.value, size),
        _PREDICTION_SCHEMA,
    )
    return expand_struct(docs, predict_udf(F.make_valid_utf8(text_of(text))))


def _predict(texts: pa.Array, profiles: LanguageProfiles, size: int) -> pa.StructArray:
    predictions = [UNDETERMINED] * len(texts)
    scores = np.zeros(len(texts))
    code_points, offsets = _normalize_code_points(texts)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(has_letter & bool(profiles.languages)):
        ngrams, counts = _count_ngrams(code_points[offsets[row] : offsets[row + 1]])
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[:size]]
        distances = profiles.distances(top_ngrams)
        predictions[row] = profiles.languages[distances.argmin()]
        scores[row] = 1 - distances.min() / (profiles.size * len(top_ngrams))
    return pa.StructArray.from_arrays(
        [pa.array(predictions, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts for each language in each batch."""
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            ngrams, counts = _merge_counts(
                [
                    _count_ngrams(_normalize_code_points(texts[rows])[0])
                    for rows in iter_text_slices(texts)
                ]
            )
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
            )


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of padded, lower-cased texts, mapping all but letters and marks to spaces."""
    padded = [f" {text}  " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4")
    distinct = np.flatnonzero(np.bincount(code_points))
    is_word_char = pc.match_substring_regex(
        pa.array(map(chr, distinct)), r"[\pL\pM]"
    ).to_numpy(zero_copy_only=False)
    lookup = np.full(distinct[-1] + 1, _SPACE, np.int32)
    lookup[distinct[is_word_char]] = distinct[is_word_char]
    return lookup[code_points], lengths_to_offsets([len(text) for text in padded])


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ascending order, and their counts."""
    partial_counts = []
    for start in range(0, len(code_points) - 2, _CHARS_PER_CHUNK):
        chunk = code_points[start : start + _CHARS_PER_CHUNK + 2].astype(np.int64)
        left = chunk[:-2]
        middle = chunk[1:-1]
        right = chunk[2:]
        in_word = middle != _SPACE
        bigrams = left << _BITS_PER_CHAR | middle
        ngrams = (
            middle[in_word],
            bigrams[in_word | (left != _SPACE)],
            (bigrams << _BITS_PER_CHAR | right)[in_word],
        )
        partial_counts.append(np.unique(np.concatenate(ngrams), return_counts=True))
    return _merge_counts(partial_counts)


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    if len(partial_counts) == 1:
        return partial_counts[0]
    ngrams, counts = np.concatenate(partial_counts, axis=1)
    distinct, inverse = np.unique(ngrams, return_inverse=True)
    return distinct, np.bincount(inverse, counts).astype(np.int64)
