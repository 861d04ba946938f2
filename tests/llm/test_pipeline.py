"""End-to-end tests that check each corpus pipeline stage against the previous stage's output."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import generate_text


def write_folder(folder, sample, documents: pa.Table) -> str:
    for name, table in (
        ("documents", documents),
        *((name, sample.arrow(name)) for name in ("labels", "benchmark")),
    ):
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, sample, tmp_path_factory):
    """Return the input rows and each stage's output for the sample plus edge-case rows and colliding column names."""
    folder = tmp_path_factory.mktemp("corpus")
    sample_docs = sample.arrow("documents")
    edge_cases = [
        {"doc_id": -k, "text": text}
        for k, text in enumerate(corpus.edge_case_texts(), 1)
    ] + [{"text": generate_text(3, 50)}]
    input_table = pa.concat_tables(
        [
            sample_docs,
            sample_docs[:3],
            pa.Table.from_pylist(edge_cases, sample_docs.schema),
        ]
    )
    for name in (*corpus.CLASHING_COLUMNS, "score", "n_words", "size", "kept_text"):
        input_table = input_table.append_column(name, pa.repeat(name, len(input_table)))
    data_dir = write_folder(folder, sample, input_table)
    results = [input_table.to_pylist()]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        results.append(docs.toArrow().to_pylist())
    return results


def count_doc_ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_all_columns_pass_through(stages):
    assert all(list(rows[0]) == list(stages[0][0]) for rows in stages[1:-1])
    assert list(stages[-1][0]) == [*stages[0][0], "epoch"]
    assert all(
        row[name] == name for row in stages[-1] for name in list(stages[0][0])[5:]
    )


def test_drops_toxic_documents_and_keeps_non_toxic(stages, sample):
    labels = sample.table("labels")
    retention_rate = (
        labels.doc_id.isin(list(count_doc_ids(stages[1]))).groupby(labels.toxic).mean()
    )
    assert retention_rate[0] > 0.98 and retention_rate[1] < 0.15


def test_keeps_one_document_per_near_duplicate_group(stages):
    fingerprints = {
        row["doc_id"]: corpus.simhash(row["text"])
        for row in stages[1]
        if row["doc_id"] is not None
    }
    assert count_doc_ids(stages[2]) == Counter(
        {
            None,
            *corpus.components(fingerprints, corpus.close_pairs(fingerprints)).values(),
        }
    )


def test_removes_repeated_passages_and_leaves_other_documents_unchanged(stages):
    output_by_id = {row["doc_id"]: row for row in stages[3]}
    for row, expected_words in zip(
        stages[2],
        corpus.deduplicate_words([(row["doc_id"], row["text"]) for row in stages[2]]),
    ):
        if expected_words == corpus.split(row["text"]):
            assert output_by_id[row["doc_id"]] == row
        elif expected_words:
            actual = output_by_id[row["doc_id"]]
            assert corpus.split(actual["text"]) == expected_words and actual[
                "n_chars"
            ] == len(actual["text"])
        else:
            assert row["doc_id"] not in output_by_id


def test_drops_exactly_the_contaminated_documents(stages, sample):
    benchmark_items = list(sample.table("benchmark").itertuples(index=False))
    clean_rows = [
        row
        for row in stages[3]
        if not corpus.contamination(row["text"], benchmark_items)[1]
    ]
    assert (
        count_doc_ids(stages[4])
        == count_doc_ids(clean_rows)
        != count_doc_ids(stages[3])
    )


def test_mixing_increases_word_count_by_50_percent(stages):
    words_before, words_after = (
        sum(len(corpus.split(row["text"])) for row in rows) for rows in stages[4:]
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.08)
    assert (
        set(count_doc_ids(stages[5])) <= set(count_doc_ids(stages[4]))
        and max(count_doc_ids(stages[5]).values()) == 2
    )


def test_empty_input(spark, sample, tmp_path):
    mixed_df = corpus_pipeline.run(
        spark, write_folder(tmp_path, sample, sample.arrow("documents")[:0])
    )
    assert (mixed_df.columns, mixed_df.count()) == (
        [*sample.arrow("documents").column_names, "epoch"],
        0,
    )
