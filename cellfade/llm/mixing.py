"""Mix sources to target weights using hash-threshold sampling on the document id, without sorting the documents.

Each source is repeated for a whole number of epochs, plus one extra copy of the documents whose hash is below its
threshold. The threshold is computed from a histogram of token counts by hash prefix. Only the bucket that contains the
budget boundary is refined, using the next bits. Samples are nested: a smaller budget selects a subset of a larger one.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfade.llm.columns import literal_col, unique_column_name, expand_struct
from cellfade.llm.joins import fits_broadcast, left_join_lookup
from cellfade.sources.workspace import materialize

_HASH_BITS = 60
_BUCKET_BITS = 12


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def compute_source_sizes(
    docs: DataFrame, *, source: str = "source", size: str = "size"
) -> DataFrame:
    """Sum sizes per ``source`` as ``source_size``. Null is a valid source; null or negative sizes count as 0."""
    return docs.groupBy(literal_col(source).alias("source")).agg(
        F.sum(_token_count(size)).alias("source_size")
    )


def allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target``, each source's share of ``budget`` tokens, to a DataFrame with ``source_size`` and ``weight``.

    Shares are proportional to weight and capped at ``max_epochs`` times the source size. Any excess is redistributed by
    weight among the uncapped sources, or left unused if all are capped. Null or negative weights count as 0.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * tokens_per_weight
        agg_exprs = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("source_size"))),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, capped_size, uncapped_weight = sources.agg(*agg_exprs).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap, weight * tokens_per_weight)
            )
        tokens_per_weight = max(
            tokens_per_weight,
            (budget - (capped_size or 0) * max_epochs) / uncapped_weight,
        )
        prev_n_capped = n_capped


def mix_sources(
    docs: DataFrame,
    targets: DataFrame | Callable[[DataFrame], DataFrame],
    *,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
    seed: int = 0,
) -> DataFrame:
    """Add ``copies``, the number of times each document is sampled, and its source's ``source_size`` and ``target``.

    ``targets`` holds a ``target`` token count per ``source``; duplicate sources are summed. It may also be a function
    that builds this table from the output of ``compute_source_sizes``, which avoids computing sizes twice. Within a
    source, copy counts differ by at most one, and the sampled token count is within half a document of the target. The
    result depends on the ids and ``seed``, but not on row order or partitioning.

    Null is a valid source, and null or negative sizes count as 0. Sources with no tokens or no target are not sampled.
    Rows of a source that share an id, including null, are sampled together as one document. Empty input returns an
    empty DataFrame. Other columns are preserved unless an added column has the same name.
    """
    doc_hash = document_hash(literal_col(doc_id), seed)
    hashed_docs = materialize(
        docs.select(
            literal_col(source).alias("source"),
            doc_hash.alias("hash"),
            _token_count(size).alias("size"),
        )
    )
    sizes = compute_source_sizes(hashed_docs)
    targets = targets(sizes) if callable(targets) else targets
    target_totals = targets.groupBy(F.col("source").alias("key")).agg(
        F.sum("target").cast("double").alias("asked")
    )
    plan = sizes.join(target_totals, F.col("source").eqNullSafe(F.col("key")), "left")
    plan = plan.select(
        "source", "source_size", F.greatest("asked", F.lit(0.0)).alias("target")
    )
    plan = materialize(
        plan.withColumn(
            "rest", F.coalesce(F.try_mod("target", "source_size"), F.lit(0.0))
        )
    )

    thresholds = compute_budget_thresholds(
        hashed_docs, plan.filter("rest > 0").selectExpr("source", "rest AS budget")
    )
    thresholds = thresholds.selectExpr("source AS key", "threshold")
    epochs = F.coalesce(
        F.round(F.try_divide(F.col("target") - F.col("rest"), "source_size")), F.lit(0)
    ).cast("long")
    rule_struct = F.struct(
        "source_size",
        "target",
        epochs.alias("epochs"),
        F.coalesce("threshold", F.lit(0)).alias("below"),
    )
    rules = plan.join(thresholds, F.col("source").eqNullSafe(F.col("key")), "left")
    rules = rules.select(F.col("source").alias("key"), rule_struct.alias("value"))

    rule_col = unique_column_name(docs, "_rule")
    can_broadcast = fits_broadcast(plan, "source")
    joined = left_join_lookup(
        docs, rule_col, literal_col(source), rules, doc_hash, can_broadcast
    )
    rule = F.col(rule_col)
    copies = rule.epochs + (doc_hash < rule.below).cast("long")
    return expand_struct(
        joined, rule.dropFields("epochs", "below").withField("copies", copies)
    ).drop(rule_col)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, replacing that column with a zero-based ``epoch`` index."""
    sampled = mixed.filter(F.col("copies") > 0)
    return sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    ).drop("copies")


def document_hash(doc_id: Column, seed: int = 0) -> Column:
    """Return the seeded, non-negative hash of a document id used for threshold sampling."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 64 - _HASH_BITS)


def compute_budget_thresholds(hashed_docs: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each ``source`` and ``budget``, find the hash ``threshold`` that selects the closest number of tokens.

    ``hashed_docs`` has ``source``, ``size`` and ``hash`` (from ``document_hash``). A source may have several budgets,
    e.g. for training sets of increasing size; all are computed in the same passes. A budget that covers the entire
    source produces no output row.
    """
    can_broadcast = fits_broadcast(budgets, "source")
    boundaries = budgets.selectExpr(
        "source", "budget", "0L AS bucket", "double(budget) AS rest"
    ).distinct()
    hashed_docs = hashed_docs.select("source", "hash", "size").filter("size > 0")
    resolved = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundary_list = F.collect_list(F.struct("budget", "bucket", "rest")).alias(
            "value"
        )
        by_source = boundaries.groupBy(F.col("source").alias("key")).agg(boundary_list)
        hashed_docs = left_join_lookup(
            hashed_docs.drop("open"),
            "open",
            F.col("source"),
            by_source,
            F.col("hash"),
            can_broadcast,
        )
        matching_boundaries = F.expr(
            f"filter(open, boundary -> boundary.bucket = shiftright(hash, {shift + _BUCKET_BITS}))"
        )
        hashed_docs = hashed_docs.withColumn("open", matching_boundaries).filter(
            "size(open) > 0"
        )
        hashed_docs = materialize(hashed_docs) if resolved else hashed_docs
        histogram = (
            hashed_docs.withColumn("boundary", F.explode("open"))
            .groupBy(
                "source",
                "boundary.budget",
                "boundary.rest",
                F.shiftright("hash", shift).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("tokens"),
                F.min("hash").alias("lowest"),
                F.max("hash").alias("highest"),
            )
        )
        preceding_tokens = F.sum("tokens").over(
            Window.partitionBy("source", "budget").orderBy("bucket")
        ) - F.col("tokens")
        boundary_buckets = materialize(
            histogram.withColumn("rest", F.col("rest") - preceding_tokens).filter(
                "rest >= 0 AND rest < tokens"
            )
        )
        threshold_expr = "lowest + IF(2 * rest >= tokens, 1, 0) AS threshold"
        resolved.append(
            boundary_buckets.filter("lowest = highest").selectExpr(
                "source", "budget", threshold_expr
            )
        )
        boundaries = boundary_buckets.filter("lowest < highest")
        if boundaries.count() == 0:
            break
    return reduce(DataFrame.union, resolved)


def _token_count(size: str) -> Column:
    return F.greatest(literal_col(size).cast("long"), F.lit(0))
