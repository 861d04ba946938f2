"""Bottom-k sketches of word shingles: compact fingerprints for estimating the overlap between two texts.

A sketch is the ``k`` smallest distinct shingle hashes, in ascending order. It is a uniform sample of the shingles that
is consistent across texts, so sketches can be compared and merged without the original texts. Functions that take a
sketch must be passed the same ``k`` it was built with. Everything here runs in the JVM.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfade.llm.columns import let, literal_col, text_of, expand_struct

SKETCH_SIZE = 64
SHINGLE_WORDS = 5

_MAX_HASH = (1 << 63) - 1


def fingerprint_documents(
    docs: DataFrame,
    *,
    text: str = "text",
    k: int = SKETCH_SIZE,
    shingle: int = SHINGLE_WORDS,
) -> DataFrame:
    """Add the ``sketch`` of each full text and ``n_shingles``, its estimated number of distinct shingles.

    Null and empty texts get an empty sketch and zero shingles. Rows are processed independently, without a shuffle, so
    identical texts and duplicate rows get identical results. Empty input yields empty output. Existing columns are
    preserved unless they share a name with an output column.
    """

    def build_result(hashes: Column) -> Column:
        return F.struct(
            hashes.alias("sketch"),
            estimate_distinct_shingles(hashes, k).alias("n_shingles"),
        )

    return expand_struct(docs, let(sketch(text_of(text), k, shingle), build_result))


def sketch(text: Column, k: int = SKETCH_SIZE, shingle: int = SHINGLE_WORDS) -> Column:
    """Sketch the lower-cased, whitespace-tokenised text. A text of fewer than ``shingle`` words is one shingle."""
    if k < 2 or shingle < 1:
        raise ValueError("k must be at least 2 and shingle positive")

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle, F.lit(0)))
        hashes = F.transform(
            starts,
            lambda i: F.xxhash64(
                *(F.get(words, i + offset) for offset in range(shingle))
            ),
        )
        return F.when(F.size(words) > 0, hashes).otherwise(F.array())

    words = F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0)
    return _bottom_k(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_shingles), k
    )


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of their union. Shingles that would span both texts are not included."""
    return _bottom_k(
        F.concat(F.coalesce(left, F.array()), F.coalesce(right, F.array())), k
    )


def merge_sketches(
    df: DataFrame, keys: Sequence[str], *, column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys`` and merge each group's sketches, e.g. all pages of a book or all documents from a source.

    Null keys form their own group, and a null sketch is treated as empty. Each task emits at most ``k`` hashes per
    group, regardless of group size.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    key_cols = [literal_col(key).alias(name) for key, name in zip(keys, key_aliases)]
    hashes = df.select(
        *key_cols, F.explode_outer(literal_col(column)).alias("hash")
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy(*key_aliases).orderBy(F.asc_nulls_last("hash"))
    )
    smallest_hashes = hashes.withColumn("rank", rank).filter(F.col("rank") <= k)
    return (
        smallest_hashes.groupBy(*key_aliases)
        .agg(F.sort_array(F.collect_list("hash")))
        .toDF(*keys, column)
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Two empty texts have similarity 1.

    The result is exact if both texts have fewer than ``k`` shingles.
    """

    def jaccard(a: Column, b: Column) -> Column:
        similarity = F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
        return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(similarity)

    return _compare_on_common_sample(left, right, k, jaccard)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``; 1 if ``query`` is empty.

    The result is null if ``reference`` is so much larger that the common sample contains no hashes from ``query``.
    """

    def containment(a: Column, b: Column) -> Column:
        return F.try_divide(F.size(F.array_intersect(a, b)), F.size(a))

    return F.when(F.size(query) == 0, 1.0).otherwise(
        _compare_on_common_sample(query, reference, k, containment)
    )


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate a sketch's distinct shingle count: exact below ``k``, else with relative error about 1 / sqrt(k - 2)."""
    sample_rate = _sketch_threshold(hashes, k).cast("double") / 2.0**64 + 0.5
    return F.when(F.size(hashes) < k, F.size(hashes).cast("double")).otherwise(
        F.try_divide(F.lit(k - 1), sample_rate)
    )


def to_hex(hashes: Column) -> Column:
    """Encode a sketch as a hex string with 16 digits per hash."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _sketch_threshold(hashes: Column, k: int) -> Column:
    """Return the value up to which the sketch contains every shingle hash of its text."""
    return F.coalesce(F.get(hashes, k - 1), F.lit(_MAX_HASH))


def _compare_on_common_sample(
    left: Column, right: Column, k: int, metric: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``metric`` to both sketches after truncating them to the lower of their thresholds."""

    def compare_up_to(limit: Column) -> Column:
        return metric(
            F.filter(left, lambda value: value <= limit),
            F.filter(right, lambda value: value <= limit),
        )

    return let(
        F.least(_sketch_threshold(left, k), _sketch_threshold(right, k)), compare_up_to
    )
