"""Cross-document substring deduplication with a count-min sketch prefilter.

The sketch must grow with the corpus to stay selective, so it is sharded by hash and never broadcast. Documents are
partitioned into blocks of several megabytes, and all passes over the text reuse that single shuffle.

1. Each block builds a sparse sketch of its distinct windows (four bytes per window) and sends one list per shard.
2. Each shard merges the block sketches and flags the windows estimated to occur in at least two blocks.
   Counters only overestimate, and duplicates within a block are detected locally, so there are no false negatives.
3. Only these candidate windows get a 128-bit digest of their words. They are grouped by digest, first within each
   block and then across blocks, and flagged if they occur in an earlier document.
4. Each block removes the duplicate windows from its texts.

A block sends a shard one entry per distinct window, regardless of how often the window occurs. Each response is a
bitmap with one bit per entry, and all-zero responses are omitted.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellfade.llm.columns import literal_col
from cellfade.llm.words import (
    Words,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    mix64,
    iter_text_slices,
)

_SKETCH_DEPTH = 3
_CELLS_PER_ENTRY = 4

# Per-row overhead added to the text length when sizing blocks.
_ROW_BYTES = 64

_MAX_BLOCK_BYTES = 64 << 20
_TEXT_BYTES_PER_ENTRY_LIST = 4096

_MAX_ID = (1 << 63) - 1

# The "shard" field routes a digest to its shard, where "high" and "low" are compared.
_DIGEST_DTYPE = np.dtype([("high", "<i8"), ("low", "<i4"), ("shard", "<u4")])
_CANDIDATE_DTYPE = np.dtype([("high", "<i8"), ("low", "<i4"), ("id", "<i8")])

_REQUEST_SCHEMA = "shard int, block int, entries binary"
_RESPONSE_SCHEMA = "block int, shard int, is_exact boolean, entries binary"
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, kept_text string"


def deduplicate_substrings(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = 13,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller integer id.

    Words are split on ASCII whitespace and compared without normalization. Matching uses the original input, so the
    earliest document keeps a passage, and repeats within a single document are preserved.

    Adds ``n_words``, ``n_removed`` and ``kept_text``, the deduplicated text with its remaining line breaks and spacing
    preserved. Null text has zero words and stays null, and text shorter than a window is unchanged. Rows with the same
    id are not deduplicated against each other, duplicate rows are preserved, and null ids sort last. Empty input
    produces empty output. Other columns pass through unless their names collide with an added column.

    ``block_bytes`` is the average amount of text a task holds in memory and does not affect the result. By default it
    scales with the square root of the corpus size, up to 64 MB, to avoid tiny entry lists between blocks and shards.
    """
    if window < 1 or (block_bytes is not None and block_bytes < 1):
        raise ValueError("window and block_bytes must be positive")
    aliases = {
        name: "text" if name == text else f"other_{i}"
        for i, name in enumerate(docs.columns)
    }
    rows = docs.select(
        F.coalesce(literal_col(doc_id).cast("long"), F.lit(_MAX_ID)).alias("id"),
        literal_col(text).cast("string").alias("text"),
        *(
            literal_col(name).alias(alias)
            for name, alias in aliases.items()
            if name != text
        ),
    )
    rows, n_blocks = _assign_blocks(rows, block_bytes)
    added_schema = StructType.fromDDL(_RESULT_SCHEMA)
    result_schema = StructType([*rows.schema, *added_schema])
    passes = _BlockPasses(
        window, n_shards=n_blocks, result=to_arrow_schema(result_schema)
    )
    n_partitions = min(
        n_blocks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )

    def repartition_and_group(key: str, df: DataFrame) -> GroupedData:
        """Partition round-robin by ``key`` and group by it. Hash partitioning would double the load on some tasks."""
        return df.repartitionById(n_partitions, key).groupBy(key)

    blocks = repartition_and_group("block", rows)
    sketches = blocks.applyInArrow(lambda block: passes.sketch(block), _REQUEST_SCHEMA)
    approx_flags = (
        repartition_and_group("shard", sketches)
        .applyInArrow(_flag_repeat_candidates, _RESPONSE_SCHEMA)
        .repartitionById(n_partitions, "block")
    )
    candidates = blocks.cogroup(approx_flags.groupBy("block")).applyInArrow(
        lambda block, responses: passes.digest(block, responses), _REQUEST_SCHEMA
    )
    exact_flags = repartition_and_group("shard", candidates).applyInArrow(
        _flag_duplicate_windows, _RESPONSE_SCHEMA
    )
    deduplicated = blocks.cogroup(
        repartition_and_group("block", approx_flags.union(exact_flags))
    ).applyInArrow(lambda block, responses: passes.cut(block, responses), result_schema)
    original_columns = [
        F.col(alias).alias(name)
        for name, alias in aliases.items()
        if name.lower() not in added_schema.names
    ]
    if "copies" in rows.columns:
        deduplicated = deduplicated.withColumn(
            "copies", F.explode(F.sequence(F.lit(1), "copies"))
        )
    return deduplicated.select(*original_columns, *added_schema.names)


def _assign_blocks(df: DataFrame, block_bytes: int | None) -> tuple[DataFrame, int]:
    """Return ``df`` with a ``block`` column, and the block count. Assignment is content-based, so it is retry-safe.

    Hashing cannot separate identical rows. If duplicates alone would overflow a block, they are aggregated before the
    shuffle into salted rows, each representing at most one block's worth of ``copies``.
    """
    row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + _ROW_BYTES
    content_hash = F.xxhash64("id", "text")
    sizes_by_hash = df.groupBy(content_hash).agg(
        F.sum(row_bytes).alias("bytes"), F.max(row_bytes).alias("once")
    )
    total_bytes, max_duplicate_bytes = (
        value or 0
        for value in sizes_by_hash.selectExpr("sum(bytes)", "max(bytes - once)").first()
    )
    block_bytes = block_bytes or min(
        math.isqrt(total_bytes * _TEXT_BYTES_PER_ENTRY_LIST) + 1, _MAX_BLOCK_BYTES
    )
    n_blocks = total_bytes // block_bytes + 1
    if max_duplicate_bytes > block_bytes:
        content_hash = F.xxhash64(
            *(F.col(name).cast("string") for name in df.columns)
        ) % n_blocks + F.col("piece")
        copies_per_salt = F.ceil(block_bytes / row_bytes)
        count = F.col("count")
        salts = F.explode(F.sequence(F.lit(0), F.ceil(count / copies_per_salt) - 1))
        df = df.groupBy(*df.columns).count().withColumn("piece", salts)
        df = df.withColumn(
            "copies", F.least(copies_per_salt, count - F.col("piece") * copies_per_salt)
        )
    return (
        df.withColumn("block", F.pmod(content_hash, F.lit(n_blocks)).cast("int")).drop(
            "count", "piece"
        ),
        n_blocks,
    )


@dataclass(frozen=True)
class _BlockPasses:
    """The three passes over a block. A window's position is the index of its first word in the sorted block."""

    window: int
    n_shards: int
    result: pa.Schema

    def sketch(self, block: pa.Table) -> pa.Table:
        """Return the block's distinct window hash codes, one list per shard. A code maps to one cell per sketch row."""
        window_keys = np.sort(self._windows(block)[1])
        window_keys = window_keys[_run_start_mask(window_keys)]
        return _pack_by_shard(block, window_keys >> 32, window_keys.astype("<u4"))

    def digest(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Return each distinct candidate digest with the smallest document id that contains it in this block."""
        _, digests, ids, is_first = self._suspects(_sort_block(block), responses)
        digests = digests[is_first]
        candidates = np.rec.fromarrays(
            [digests["high"], digests["low"], ids[is_first]], _CANDIDATE_DTYPE
        )
        return _pack_by_shard(block, digests["shard"], candidates)

    def cut(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Return the block's rows with their word counts and deduplicated text."""
        block = _sort_block(block)
        positions, digests, ids, is_first = self._suspects(block, responses)
        group_ids = np.cumsum(is_first) - 1
        is_cross_block_duplicate = _unpack_response_flags(
            responses, digests["shard"][is_first], is_exact=True
        )
        duplicate_positions = np.sort(
            positions[
                is_cross_block_duplicate[group_ids] | (ids > ids[is_first][group_ids])
            ]
        )
        n_words, n_removed, cleaned_texts = [], [], []
        for row_slice, words, word_offset in _iter_block_slices(block):
            span_starts, span_ends = words.covered_runs(
                _within(duplicate_positions, words, word_offset), self.window
            )
            n_words.append(words.counts)
            n_removed.append(
                np.diff(
                    lengths_to_offsets(span_ends - span_starts)[
                        np.searchsorted(span_starts, words.bounds)
                    ]
                )
            )
            cleaned_texts.append(
                _remove_word_spans(
                    block["text"][row_slice], words, span_starts, span_ends
                )
            )
        columns = [
            *block.columns,
            np.concatenate(n_words),
            np.concatenate(n_removed),
            pa.concat_arrays(cleaned_texts),
        ]
        return pa.table(columns, self.result.names).cast(self.result)

    def _windows(self, block: pa.Table) -> tuple[np.ndarray, ...]:
        """Return each window's position, key (shard and 32-bit hash code packed into an int64) and document id."""
        positions, window_keys, ids = [], [], []
        for row_slice, words, word_offset in _iter_block_slices(block):
            window_starts, hashes = words.window_hashes(self.window)
            shards = (hashes >> 32) * np.uint64(self.n_shards) >> 32
            positions.append(word_offset + window_starts)
            window_keys.append((shards << 32 | hashes & 0xFFFFFFFF).view(np.int64))
            ids.append(block["id"][row_slice].to_numpy()[words.owners[window_starts]])
        return (
            np.concatenate(positions),
            np.concatenate(window_keys),
            np.concatenate(ids),
        )

    def _suspects(self, block: pa.Table, responses: pa.Table) -> tuple[np.ndarray, ...]:
        """Return candidate positions, digests and ids sorted by digest, plus a mask of each digest's first entry."""
        positions, window_keys, ids = self._windows(block)
        is_candidate = _shared_candidate_mask(window_keys, ids, responses)
        positions = positions[is_candidate]
        ids = ids[is_candidate]
        digests = bytearray()
        for _, words, word_offset in _iter_block_slices(block):
            digests += b"".join(
                map(
                    xxhash.xxh3_128_digest,
                    words.phrases(_within(positions, words, word_offset), self.window),
                )
            )
        digests = np.frombuffer(digests, _DIGEST_DTYPE)
        digests["shard"] %= self.n_shards
        order, is_first = _sort_and_group(
            ids, digests["shard"], digests["high"], digests["low"]
        )
        return positions[order], digests[order], ids[order], is_first


def count_min(codes: np.ndarray, width: int, depth: int = _SKETCH_DEPTH) -> np.ndarray:
    """Estimate each code's frequency as the minimum of its ``depth`` counters. Never underestimates."""
    estimates = np.full(len(codes), np.iinfo(np.uint32).max, np.uint32)
    for row in range(depth):
        cells = (
            (mix64(codes.astype(np.uint64), row) >> 32) * np.uint64(width) >> 32
        ).astype(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, cells, np.uint32(1))
        np.minimum(estimates, counters[cells], out=estimates)
    return estimates


def _flag_repeat_candidates(sketches: pa.Table) -> pa.Table:
    """Merge all block sketches for one shard and flag the windows estimated to occur more than once."""
    codes = _unpack_entries(sketches, "<u4")
    return _build_responses(
        sketches,
        codes,
        count_min(codes, _CELLS_PER_ENTRY * len(codes)) > 1,
        is_exact=False,
    )


def _shared_candidate_mask(
    window_keys: np.ndarray, ids: np.ndarray, responses: pa.Table
) -> np.ndarray:
    """Return a mask of the windows that may occur in another block or in another document in this block."""
    order = np.argsort(window_keys)
    starts = np.flatnonzero(_run_start_mask(window_keys[order]))
    ids = ids[order]
    key_flags = _unpack_response_flags(
        responses, window_keys[order[starts]] >> 32, is_exact=False
    )
    key_flags |= np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
    is_candidate = np.empty(len(window_keys), bool)
    is_candidate[order] = np.repeat(key_flags, np.diff(starts, append=len(window_keys)))
    return is_candidate


def _flag_duplicate_windows(questions: pa.Table) -> pa.Table:
    """Group one shard's windows by digest and flag those that also occur in a document with a smaller id."""
    candidates = _unpack_entries(questions, _CANDIDATE_DTYPE)
    ids = candidates["id"]
    order, is_first = _sort_and_group(ids, candidates["high"], candidates["low"])
    min_ids = np.empty(len(ids), np.int64)
    min_ids[order] = ids[order[is_first]][np.cumsum(is_first) - 1]
    return _build_responses(questions, candidates, ids > min_ids, is_exact=True)


def _sort_and_group(
    ids: np.ndarray, *keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort entries by keys and then id, and a mask of the group starts in that order."""
    order = np.lexsort((ids, *reversed(keys)))
    return order, np.any([_run_start_mask(key[order]) for key in keys], axis=0)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _remove_word_spans(
    texts: pa.ChunkedArray, words: Words, span_starts: np.ndarray, span_ends: np.ndarray
) -> pa.Array:
    """Remove word spans from texts, keeping whichever separator around each span has more line breaks."""
    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    span_bounds = np.searchsorted(span_starts, words.bounds)
    for row in np.flatnonzero(np.diff(span_bounds)):
        row_spans = slice(span_bounds[row], span_bounds[row + 1])
        starts = [words.offsets[row], *words.ends[span_ends[row_spans] - 1]]
        stops = [*words.starts[span_starts[row_spans]], words.offsets[row + 1] - 1]
        segments = [words.data[start:stop] for start, stop in zip(starts, stops)]
        segments = [segment for segment in segments if segment.strip()]
        separators = [
            max(
                left[len(left.rstrip()) :],
                right[: -len(right.lstrip())],
                key=lambda sep: sep.count(b"\n"),
            )
            for left, right in zip(segments, segments[1:])
        ]
        cleaned_texts[row] = b"".join(
            segment.strip() + sep for segment, sep in zip(segments, [*separators, b""])
        )
    return pa.array(cleaned_texts, pa.binary()).view(pa.string())


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort the block deterministically so that window positions are consistent across passes."""
    return block.sort_by([("id", "ascending"), ("text", "ascending")])


def _iter_block_slices(block: pa.Table) -> Iterator[tuple[slice, Words, int]]:
    """Yield the row range, tokenized words and starting word offset of each slice of a block."""
    word_offset = 0
    for row_slice in iter_text_slices(block["text"]):
        words = Words.of(block["text"][row_slice])
        yield row_slice, words, word_offset
        word_offset += len(words.starts)


def _within(places: np.ndarray, words: Words, origin: int) -> np.ndarray:
    """Select the sorted block positions that fall within a slice and convert them to slice-relative word indices."""
    return (
        places[slice(*np.searchsorted(places, [origin, origin + len(words.starts)]))]
        - origin
    )


def _pack_by_shard(
    block: pa.Table, shards: np.ndarray, entries: np.ndarray
) -> pa.Table:
    """Serialize entries into one row per shard. The entries must already be sorted by shard."""
    starts = np.flatnonzero(_run_start_mask(shards))
    packed_entries = _pack_entries(entries, np.append(starts, len(shards)))
    block_ids = pa.repeat(block["block"][0], len(starts))
    return pa.table(
        {
            "shard": shards[starts].astype(np.int32),
            "block": block_ids,
            "entries": packed_entries,
        }
    )


def _build_responses(
    questions: pa.Table, entries: np.ndarray, flags: np.ndarray, is_exact: bool
) -> pa.Table:
    """Build a bitmap with one bit per entry for each request row, omitting rows with no flagged entries."""
    counts = _entry_byte_lengths(questions) // entries.itemsize
    bounds = lengths_to_offsets((counts + 7) // 8)
    bits = np.zeros(8 * bounds[-1], bool)
    bits[concat_ranges(8 * bounds[:-1], counts)] = flags
    bitmap = np.packbits(bits)
    columns = [
        questions["block"],
        questions["shard"],
        pa.repeat(is_exact, len(counts)),
        _pack_entries(bitmap, bounds),
    ]
    responses = pa.table(columns, ["block", "shard", "is_exact", "entries"])
    return responses.filter(np.maximum.reduceat(bitmap, bounds[:-1]) > 0)


def _unpack_response_flags(
    responses: pa.Table, shards: np.ndarray, is_exact: bool
) -> np.ndarray:
    """Decode the responses matching ``is_exact`` into one flag per entry sent. ``shards`` must be sorted ascending."""
    responses = responses.filter(pc.equal(responses["is_exact"], is_exact))
    set_bits = np.flatnonzero(np.unpackbits(_unpack_entries(responses, np.uint8)))
    bounds = 8 * lengths_to_offsets(_entry_byte_lengths(responses))
    shifts = np.searchsorted(shards, responses["shard"].to_numpy()) - bounds[:-1]
    flags = np.zeros(len(shards), bool)
    flags[set_bits + shifts[np.searchsorted(bounds, set_bits, "right") - 1]] = True
    return flags


def _pack_entries(entries: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize entries into binary values split at ``bounds``, which are cheaper to shuffle than short arrays."""
    offsets = pa.array(bounds * entries.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(entries.tobytes())]
    )


def _unpack_entries(table: pa.Table, kind: DTypeLike) -> np.ndarray:
    """Deserialize the entries of all rows into a single array of dtype ``kind``."""
    packed_entries = to_list_array(
        table["entries"].cast(pa.binary()).combine_chunks(), np.array([0, len(table)])
    )
    return np.frombuffer(pc.binary_join(packed_entries, b"")[0].as_py(), kind)


def _entry_byte_lengths(table: pa.Table) -> np.ndarray:
    """Return the size in bytes of each row's entries."""
    return pc.binary_length(table["entries"]).to_numpy()
