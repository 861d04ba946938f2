"""SimHash near-duplicate detection: link fingerprints by Hamming distance and group them into connected components."""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfade.llm.columns import literal_col, text_of, unique_column_name
from cellfade.llm.components import connected_components
from cellfade.llm.gray_index import GrayIndex
from cellfade.llm.joins import fits_broadcast, salt, with_group_min, left_join_lookup
from cellfade.llm.words import Words, lengths_to_offsets, concat_ranges, make_text_udf
from cellfade.operators.batches import run_bounds, align_batches_to_keys
from cellfade.sources.workspace import materialize

_SEED = 42
_HASHES_PER_CHUNK = 1 << 14


def simhash(text: Column, shingle: int = 3) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    Text is split on ASCII whitespace and A-Z is lowercased. Each window of ``shingle`` words, or the whole text if it
    is shorter, is hashed with XXH64 and seed 42. A fingerprint bit is set if it is set in more than half of the hashes.
    Null text and text without words have fingerprint zero.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle=shingle), "bigint")(
        text
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle: int = 3,
    distance: int = 3,
    bucket_size: int = 20_000,
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most ``distance``, with no false negatives. Fingerprints are
    deduplicated before the search, and groups are never expanded into pairs. Null and empty texts have fingerprint zero
    and are linked as usual. Duplicate rows are preserved. Rows with null ids are linked but never supply the group id,
    so a group with only null ids has a null ``component_id``. Other columns are ignored, and empty input returns an
    empty DataFrame.

    ``bucket_size`` limits the number of fingerprints per index tree. It does not affect the result.
    """
    if shingle < 1 or not 0 <= distance < 64 or bucket_size < 1 << distance + 1:
        raise ValueError(
            "shingle must be positive, distance from 0 to 63 and bucket_size at least 2^(distance + 1)"
        )
    fingerprints = materialize(
        docs.select(
            literal_col(doc_id).alias("id"),
            simhash(text_of(text), shingle).alias("fingerprint"),
        )
    )
    components = connected_components(
        link_fingerprints(
            fingerprints.select("fingerprint").distinct(), distance, bucket_size
        )
    )

    salted = fingerprints.withColumn("piece", salt(fingerprints, F.col("id")))
    min_ids = salted.groupBy("fingerprint", "piece").agg(F.min("id").alias("first_id"))
    min_ids = min_ids.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    min_ids = with_group_min(
        min_ids.withColumn("root", F.coalesce("root", "fingerprint")),
        "root",
        "first_id",
    )
    grouped = salted.join(min_ids, ["fingerprint", "piece"])
    return grouped.select(
        F.col("id").alias(doc_id), "fingerprint", F.col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **options
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``near_duplicate_groups``, preserving all columns.

    Ties on id are broken by ascending text. Rows with a null id cannot be distinguished from each other, so all of them
    are kept.
    """
    groups = near_duplicate_groups(docs, doc_id=doc_id, text=text, **options)
    canonical_id_col = unique_column_name(docs, "_first")
    rank_col = unique_column_name(docs, "_rank")
    canonical_ids = groups.filter(literal_col(doc_id) == F.col("component_id")).select(
        F.col("component_id").alias(canonical_id_col)
    )
    canonical_docs = docs.join(
        canonical_ids.hint("shuffle_hash"),
        literal_col(doc_id) == F.col(canonical_id_col),
        "left_semi",
    )
    window = Window.partitionBy(literal_col(doc_id)).orderBy(literal_col(text))
    deduplicated = (
        canonical_docs.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return deduplicated.union(docs.filter(literal_col(doc_id).isNull()))


def link_fingerprints(
    fingerprints: DataFrame, distance: int, bucket_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within ``distance``."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_keys(batches, ["free", "fixed"]):
            sizes = np.diff(run_bounds(batch, ["free", "fixed"]))
            index = GrayIndex(batch["fingerprint"].to_numpy().view(np.uint64), sizes)
            yield pa.record_batch(
                list(index.spanning_links(distance)), ["one", "other"]
            )

    buckets = _assign_buckets(fingerprints, distance, bucket_size).select(
        "bucket.*", "fingerprint"
    )
    partitioned = buckets.repartition("free", "fixed").sortWithinPartitions(
        "free", "fixed"
    )
    return partitioned.mapInArrow(find_edges, "one bigint, other bigint")


def _compute_fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    words = Words.of(texts, lower=True)
    shingle_sizes = np.minimum(words.counts, shingle)
    n_shingles = np.where(words.counts > 0, words.counts - shingle_sizes + 1, 0)
    shingles = words.phrases(
        concat_ranges(words.bounds[:-1], n_shingles),
        np.repeat(shingle_sizes, n_shingles),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", n_shingles.sum()
    )
    bit_counts = np.zeros((len(texts), 64), np.int64)
    offsets = lengths_to_offsets(n_shingles).tolist()
    for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
        for chunk_start in range(start, end, _HASHES_PER_CHUNK):
            bits = np.unpackbits(
                hashes[chunk_start : min(chunk_start + _HASHES_PER_CHUNK, end)].view(
                    np.uint8
                )
            )
            bit_counts[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return pa.array(np.packbits(bit_counts > n_shingles[:, None] // 2).view("<i8"))


def _assign_buckets(
    fingerprints: DataFrame, distance: int, bucket_size: int
) -> DataFrame:
    """Assign fingerprints to buckets of at most ``bucket_size`` so that any two within ``distance`` share a bucket.

    The varying bits of a set are split into ``distance + 1`` bands. Two fingerprints within ``distance`` match on at
    least one band, so each is assigned to one bucket per band, keyed by its ``fixed`` bits and the mask of remaining
    ``free`` bits. Oversized buckets are split recursively. Each split leaves fewer varying bits, so this terminates.
    """
    initial_masks = (
        fingerprints.sparkSession.range(1)
        .select(_leave_one_out_masks("-1L", distance + 1))
        .first()[0]
    )
    finished = []
    pending = fingerprints.withColumn(
        "cuts", F.lit(initial_masks).cast("array<bigint>")
    )
    while True:
        bucketed = pending.select("fingerprint", F.explode("cuts").alias("free"))
        bucketed = bucketed.selectExpr(
            "fingerprint", "struct(free, fingerprint & ~free AS fixed) AS bucket"
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        bucket_stats = bucketed.groupBy("bucket.free", "bucket.fixed").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        bucket_key = F.struct("free", "fixed")
        masks = _leave_one_out_masks("varying", distance + 1)
        oversized = materialize(
            bucket_stats.filter(F.col("size") > bucket_size).select(
                bucket_key.alias("key"), masks.alias("value")
            )
        )
        if oversized.count() == 0:
            return reduce(DataFrame.union, finished, bucketed)
        salt_key = F.col("fingerprint")
        can_broadcast = fits_broadcast(oversized, "key")
        joined = materialize(
            left_join_lookup(
                bucketed, "cuts", F.col("bucket"), oversized, salt_key, can_broadcast
            )
        )
        finished.append(joined.filter("cuts IS NULL").drop("cuts"))
        pending = joined.filter("cuts IS NOT NULL").drop("bucket")


def _leave_one_out_masks(mask_expr: str, n_bands: int) -> Column:
    """Split the set bits of ``mask_expr`` evenly into bands and return, per band, the mask of all other bands."""
    set_bits = f"filter(transform(sequence(0, 63), place -> shiftleft(1L, place)), bit -> bit & {mask_expr} != 0)"
    other_bits = f"filter({set_bits}, (bit, number) -> number % {n_bands} != part)"
    return F.expr(
        f"transform(sequence(0, {n_bands - 1}), part -> aggregate({other_bits}, 0L, (mask, bit) -> mask | bit))"
    )
