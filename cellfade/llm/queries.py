"""Queries that run the corpus operators with production parameters on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.llm.decontamination import find_contamination
from cellfade.llm.language import identify_language, train_language_profiles
from cellfade.llm.licenses import scan_licenses
from cellfade.llm.mixing import mix_sources, allocate_budget, word_count
from cellfade.llm.simhash import near_duplicate_groups
from cellfade.llm.style_tree import extract_main_text
from cellfade.llm.substrings import deduplicate_substrings
from cellfade.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from cellfade.operators.ordering import with_positions
from cellfade.sources.files import join
from cellfade.sources.workspace import materialize

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and summarize the matched items."""
    contamination = find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on four of five folds, holding out the remaining fold for evaluation."""
    return train_toxicity(
        docs, read(spark, data_dir, "labels").filter(_fold_id(5) != 0)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out from training."""
    docs = read(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", (_fold_id(5) == 0).alias("held_out"), "score", "predicted"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the best-matching license and all detected licenses for each document."""
    scanned = scan_licenses(read(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        "license",
        "dice",
        F.array_join("licenses.license", ",").alias("licenses"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two of three folds, and flag held-out documents."""
    docs = read(spark, data_dir, "documents")
    predictions = identify_language(
        docs, train_language_profiles(docs.filter(_fold_id(3) != 1))
    )
    return predictions.select(
        "doc_id", (_fold_id(3) == 1).alias("held_out"), "lang_pred", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-grams duplicated from an earlier document, and hash the remaining words."""
    words = F.array_remove(
        F.split(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]"), ""
    )
    deduplicated = deduplicate_substrings(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.concat_ws(" ", words), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def weighted_mix(docs: DataFrame) -> DataFrame:
    """Mix documents with a ``size`` column, assigning ``SOURCE_WEIGHTS`` round-robin to sources sorted by name."""
    return mix_sources(docs, _compute_token_targets)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the weighted mix, with its source's size and target."""
    docs = read(spark, data_dir, "documents")
    mixed = weighted_mix(
        materialize(
            docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
        )
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def _compute_token_targets(sizes: DataFrame) -> DataFrame:
    order_cols = {
        "part": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    sorted_sizes = materialize(
        sizes.orderBy(F.asc_nulls_last("source")).withColumns(order_cols)
    )
    weight = F.lit(list(SOURCE_WEIGHTS))[(F.col("position") - 1) % len(SOURCE_WEIGHTS)]
    sources = materialize(
        with_positions(sorted_sizes, [], "part", ["row"]).withColumn("weight", weight)
    )
    total_tokens = sources.agg(F.sum("source_size")).first()[0] or 0
    return allocate_budget(sources, MIX_SHARE * total_tokens, MAX_EPOCHS)


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
