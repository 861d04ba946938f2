"""Detect n-grams from benchmark questions and answers in training documents, using an Aho-Corasick automaton.

Each automaton symbol is a whole normalised word, so there is at most one state per word of an n-gram, and match
positions are word indices that map directly back to the original text.

Transitions from the start state are expensive because they scan the first words of all n-grams linearly. Words that
cannot be part of any match are therefore filtered out first.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cache, reduce

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfade.llm.columns import literal_col, text_of, unique_column_name, expand_struct
from cellfade.llm.joins import left_join_lookup
from cellfade.llm.words import ALPHANUMERIC, Words, to_list_array, make_text_udf
from cellfade.sources.workspace import materialize

_WORD_PATTERN = r"[0-9A-Za-z[^\x00-\x7F]]+"
_WINDOWS_PER_CHUNK = 200

# Each word is encoded as one of the roughly one million code points above the Basic Multilingual Plane.
_FIRST_CODE_POINT = 0x10000
_ALPHABET_SIZE = 0x100000
_MAX_AUTOMATON_WORDS = 800_000

_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>"
)
_SCAN_SCHEMA = f"n_words bigint, item_ids array<string>, spans {_SPANS_TYPE}"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = 10,
    automaton_words: int = 250_000,
) -> DataFrame:
    """Flag every document word covered by an n-gram of ``window`` words that also occurs in a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. N-grams are built separately
    for each ``item_texts`` column, such as question and answer. An item text shorter than ``window`` is one n-gram.

    Adds ``n_words``, ``n_hit`` (the flagged word count), ``item_ids`` (sorted as strings) and ``spans``. Each span is a
    maximal run of flagged words, given as code point offsets ``start`` and ``end`` in the original text and as word
    indices; both are 0-based and end-exclusive. Null document or item text is treated as empty. Items with a null id
    flag words but are not listed, duplicate items count once, and an empty benchmark flags nothing. Text is never
    truncated, and empty input produces empty output. Other columns are preserved unless an output column has the
    same name.

    Documents are scanned once, without a shuffle. A benchmark of more than ``automaton_words`` words is sharded across
    several automata of about that size, which takes one scan per shard and produces the same result.
    """
    if window < 1 or not 0 < automaton_words <= _MAX_AUTOMATON_WORDS:
        raise ValueError(
            f"window must be positive, and automaton_words from 1 to {_MAX_AUTOMATON_WORDS}"
        )
    chunks_df = _pieces(items, item_id, item_texts, window)
    n_shards = -(
        -(chunks_df.agg(F.sum(F.size("words"))).first()[0] or 1) // automaton_words
    )

    def scan_shard(shard_id: int) -> Column:
        shard_df = chunks_df.where(
            F.pmod(F.xxhash64("item", "words"), F.lit(n_shards)) == shard_id
        )
        matcher = docs.sparkSession.sparkContext.broadcast(
            _Matcher(shard_df.collect(), window)
        )
        return make_text_udf(lambda texts: matcher.value.scan(texts), _SCAN_SCHEMA)(
            text_of(text)
        )

    result_col = unique_column_name(docs, "_found")
    shard_hits_col = unique_column_name(docs, "_earlier")
    scanned_df = docs.withColumn(result_col, scan_shard(0))
    if n_shards > 1:
        digest = F.sha2(text_of(text), 256)
        hits = (
            docs.select(digest.alias("key"), scan_shard(shard_id).alias("hit"))
            for shard_id in range(1, n_shards)
        )
        hits = reduce(
            DataFrame.union,
            (materialize(df.where("size(hit.spans) > 0").distinct()) for df in hits),
        )
        hits_by_digest = hits.groupBy("key").agg(F.collect_list("hit").alias("value"))
        salt_source = F.concat_ws(
            ",", *(text_of(name) for name in docs.columns if name != text)
        )
        scanned_df = left_join_lookup(
            scanned_df,
            shard_hits_col,
            digest,
            hits_by_digest,
            salt_source,
            is_small=False,
        )
        merged = F.aggregate(shard_hits_col, F.col(result_col), _merge_scan_results)
        scanned_df = scanned_df.withColumn(
            result_col, F.coalesce(merged, F.col(result_col))
        ).drop(shard_hits_col)
    n_hit = F.aggregate(
        F.col(result_col).spans,
        F.lit(0).cast("long"),
        lambda n, span: n + span.end_word - span.first_word,
    )
    return expand_struct(scanned_df, F.col(result_col).withField("n_hit", n_hit)).drop(
        result_col
    )


def _pieces(
    items: DataFrame, item_id: str, item_texts: Sequence[str], window: int
) -> DataFrame:
    """Split each item's words into bounded-length chunks that overlap so that no n-gram is lost."""
    texts = F.explode(F.array(*map(text_of, item_texts)))
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    return (
        items.select(
            literal_col(item_id).cast("string").alias("item"), texts.alias("text")
        )
        .select(
            "item", F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0).alias("words")
        )
        .where(F.size("words") > 0)
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), last_start, F.lit(_WINDOWS_PER_CHUNK))),
        )
        .select(
            "item",
            F.slice("words", F.col("start"), _WINDOWS_PER_CHUNK + window - 1).alias(
                "words"
            ),
        )
        .distinct()
    )


def _merge_scan_results(one: Column, other: Column) -> Column:
    """Combine two scan results for the same text: union the item ids and merge overlapping or adjacent spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last.end, span.end))
        extended = extended.withField(
            "end_word", F.greatest(last.end_word, span.end_word)
        )
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span.first_word <= last.end_word, merged).otherwise(
            F.array_append(acc, span)
        )

    spans = F.aggregate(
        F.sort_array(F.concat(one.spans, other.spans)),
        F.array().cast(_SPANS_TYPE),
        merge_span,
    )
    item_ids = F.sort_array(F.array_union(one.item_ids, other.item_ids))
    return one.withField("item_ids", item_ids).withField("spans", spans)


class _Matcher:
    """An Aho-Corasick automaton over benchmark n-grams, with the vocabulary that maps words to its symbols.

    Word ids are vocabulary indices, with one extra id for out-of-vocabulary words. ``neighbours`` holds the bigrams
    that occur in the items, and ``shortest`` holds the length of the shortest n-gram containing each word.
    """

    def __init__(self, chunks: Iterable[tuple[str | None, list[str]]], window: int):
        symbols: dict[bytes, str] = {}
        items_by_pattern: dict[str, set] = defaultdict(set)
        bigrams: set[int] = set()
        min_lengths: dict[str, int] = {}
        for item_id, words in chunks:
            encoded = "".join(
                symbols.setdefault(
                    w.encode().lower(), chr(_FIRST_CODE_POINT + len(symbols))
                )
                for w in words
            )
            for start in range(max(len(encoded) - window, 0) + 1):
                items_by_pattern[encoded[start : start + window]].add(item_id)
            bigrams.update(
                _encode_bigrams(
                    np.array(
                        [ord(symbol) - _FIRST_CODE_POINT for symbol in encoded],
                        np.int64,
                    )
                ).tolist()
            )
            for symbol in encoded:
                min_lengths[symbol] = min(min_lengths.get(symbol, window), len(encoded))
        self.vocabulary = pa.array(list(symbols), pa.large_binary())
        self.neighbours = pd.Index(list(bigrams), np.int64)
        self.shortest = np.array(
            [
                *(min_lengths[symbol] for symbol in symbols.values()),
                np.iinfo(np.int64).max,
            ]
        )
        self.sizes = np.array([len(pattern) for pattern in items_by_pattern], np.int64)
        # Intern the tuples so that n-grams with the same item ids share one object.
        intern_ids = cache(tuple)
        self.items = [
            intern_ids(frozenset(item_ids - {None}))
            for item_ids in items_by_pattern.values()
        ]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(items_by_pattern):
            self.automaton.add_word(pattern, pattern_id)
        self.automaton.make_automaton()

    def scan(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, matched item ids and contaminated spans for each text."""
        words = Words.of(texts, ALPHANUMERIC, lower=True)
        doc_indices, last_words, pattern_ids = self._matches(words)
        items_by_doc: list[set] = [set() for _ in range(len(texts))]
        for doc_index, pattern_id in set(
            zip(doc_indices.tolist(), pattern_ids.tolist())
        ):
            items_by_doc[doc_index].update(self.items[pattern_id])
        item_ids = pa.array(
            [sorted(ids) for ids in items_by_doc], pa.list_(pa.string())
        )
        spans = _to_char_spans(
            words,
            *words.covered_runs(
                last_words + 1 - self.sizes[pattern_ids], self.sizes[pattern_ids]
            ),
        )
        return pa.StructArray.from_arrays(
            [pa.array(words.counts), item_ids, spans], ["n_words", "item_ids", "spans"]
        )

    def _matches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index, last word index and pattern id of each contiguous match within one document."""
        word_ids = (
            pc.index_in(words.to_arrow(), self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        candidates = self._possible_words(word_ids)
        encoded = (
            (word_ids[candidates] + _FIRST_CODE_POINT)
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )
        matches = list(self.automaton.iter(encoded)) if self.items else []
        positions, pattern_ids = np.array(matches, np.int64).reshape(-1, 2).T
        first_words = candidates[positions + 1 - self.sizes[pattern_ids]]
        last_words = candidates[positions]
        doc_indices = np.searchsorted(words.bounds, last_words, "right") - 1
        is_valid = (last_words + 1 - first_words == self.sizes[pattern_ids]) & (
            first_words >= words.bounds[doc_indices]
        )
        return doc_indices[is_valid], last_words[is_valid], pattern_ids[is_valid]

    def _possible_words(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the indices of words in a run of known bigrams that is at least as long as their shortest n-gram."""
        breaks = (
            np.flatnonzero(self.neighbours.get_indexer(_encode_bigrams(word_ids)) < 0)
            + 1
        )
        run_lengths = np.diff(breaks, prepend=0, append=len(word_ids))
        return np.flatnonzero(
            run_lengths.repeat(run_lengths) >= self.shortest[word_ids]
        )


def _encode_bigrams(word_ids: np.ndarray) -> np.ndarray:
    """Encode each pair of consecutive word ids as a unique integer."""
    return word_ids[:-1].astype(np.int64) * _ALPHABET_SIZE + word_ids[1:]


def _to_char_spans(words: Words, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """Convert word ranges to per-document spans, counting code points by skipping UTF-8 continuation bytes."""
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    continuations = np.flatnonzero(np.frombuffer(words.data, np.uint8) >> 6 == 2)
    byte_offsets = np.array(
        [words.offsets[doc_indices], words.starts[starts], words.ends[ends - 1]]
    )
    doc_start, start, end = byte_offsets - np.searchsorted(continuations, byte_offsets)
    fields = [
        start - doc_start,
        end - doc_start,
        starts - words.bounds[doc_indices],
        ends - words.bounds[doc_indices],
    ]
    spans = pa.StructArray.from_arrays(
        fields, ["start", "end", "first_word", "end_word"]
    )
    return to_list_array(spans, np.searchsorted(starts, words.bounds))
