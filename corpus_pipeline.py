"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the session, the full output of the previous stage, and the data directory containing the ``labels`` and
``benchmark`` tables. All stages but the last preserve their input columns, including extra ones. Every stage treats
null text as empty, processes texts of any length without truncation, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfade.llm.columns import literal_col
from cellfade.llm.decontamination import find_contamination
from cellfade.llm.mixing import explode_copies, word_count
from cellfade.llm.queries import read, toxicity_model, weighted_mix
from cellfade.llm.simhash import drop_near_duplicates
from cellfade.llm.substrings import deduplicate_substrings
from cellfade.llm.toxicity import score_toxicity
from cellfade.sources.files import join
from cellfade.sources.workspace import new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. The result depends only on the text, so duplicate rows are treated the same."""
    scored_df = score_toxicity(
        _pack_row_with_inputs(docs, "text"), toxicity_model(spark, docs, sf_dir)
    )
    return scored_df.filter("predicted = 0").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and drop duplicate rows. Rows with null ids are all kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty as a result.

    ``n_chars`` is updated to match. Rows with the same id are not deduplicated against each other, and null ids sort last.
    """
    metadata = F.struct(*(literal_col(name) for name in docs.columns if name != "text"))
    deduplicated_df = deduplicate_substrings(
        docs.select("doc_id", "text", metadata.alias("row"))
    )
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_removed") > 0, length).otherwise(F.col("row.n_chars")),
        )
    filtered_df = deduplicated_df.filter("n_removed = 0 OR n_removed < n_words").select(
        row.alias("row")
    )
    return filtered_df.select(
        *(F.col("row")[name].alias(name) for name in docs.columns)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Only the text is checked, so duplicate rows are treated the same."""
    contamination_df = find_contamination(
        _pack_row_with_inputs(docs, "text"), read(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter("n_hit = 0").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replicate each document according to the weighted mix, numbering its copies in the ``epoch`` column.

    A null source is treated as its own source. Rows with the same source and id are sampled together.
    """
    mixed_df = weighted_mix(
        _pack_row_with_inputs(
            docs, "doc_id", "source", word_count(F.col("text")).alias("size")
        )
    )
    return (
        explode_copies(mixed_df)
        .select(F.col("row").withField("epoch", F.col("epoch")).alias("row"))
        .select("row.*")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    staging_dir = new_folder(spark)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(join(staging_dir, name))
        docs = spark.read.parquet(join(staging_dir, name))
    return docs


def _pack_row_with_inputs(docs: DataFrame, *input_columns) -> DataFrame:
    """Select an operator's inputs plus the full row as a struct, so its outputs cannot overwrite the original columns."""
    return docs.select(*input_columns, F.struct("*").alias("row"))
