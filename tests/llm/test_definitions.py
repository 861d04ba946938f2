"""Tests that corpus queries match their reference SQL definitions, run in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellfade.llm.definitions import CONTAMINATION_SQL, REPEATED_PASSAGES_SQL
from cellfade.llm.queries import contamination_report, repeated_passages
from tests.llm.corpus import edge_case_texts, generate_text
from tests.support.compare import assert_rows


@pytest.fixture(scope="module")
def data_dir(sample, tmp_path_factory):
    """Write the sample corpus and benchmark, extended with synthetic edge-case texts and short items."""
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *edge_case_texts() * 2,
        f"{generate_text(1, 20)} Who, WROTE this? {generate_text(2, 20)}",
        generate_text(2, 13),
        generate_text(2, 12),
    ]
    items = [None, "", "?", "who wrote this", "who wrote this", generate_text(1, 11)]
    for name, key, extra_texts in (
        ("documents", "doc_id", texts),
        ("benchmark", "item_id", items),
    ):
        sample_table = sample.arrow(name).select([key, "text"])
        extra_table = pa.table(
            {key: range(10**6, 10**6 + len(extra_texts)), "text": extra_texts}
        ).cast(sample_table.schema)
        pq.write_table(
            pa.concat_tables([sample_table, extra_table]),
            output_dir / f"{name}.parquet",
        )
    return output_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (contamination_report, CONTAMINATION_SQL),
        (repeated_passages, REPEATED_PASSAGES_SQL),
    ],
    ids=["contamination", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        result_df = query(spark, str(data_dir))
        expected = connection.sql(statement)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())
