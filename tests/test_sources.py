"""Tests for input readers, atomic table writes and the shared checkpoint directory."""

import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellfade import InputError, SetupError, read_table
from cellfade.operators.batches import create_local_df
from cellfade.schema import READOUT_ID, TARGET, VEHICLE
from cellfade.sources import tables
from cellfade.sources.inputs import READOUTS
from cellfade.sources.tables import Table, fingerprint
from cellfade.sources.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    new_folder,
    shared_folder,
)
from tests.support.compare import assert_rows
from tests.support.sessions import settings, stopped_before_commit


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path), "numbers")


def write_parquet_file(path: Path, **columns) -> str:
    pq.write_table(pa.table(columns), path)
    return str(path)


def test_table_can_be_overwritten_by_query_that_reads_it(spark, table):
    table.write(spark.range(3))
    table.write(table.read().selectExpr("id * 10 AS id"))
    table.append(spark.range(7, 8))
    assert_rows(read_table(spark, table.path), [(0,), (10,), (20,), (7,)])
    assert table.unused_folders() == [f"{table.path}/v000001"]


def test_patches_write_only_changed_keys_until_compaction(spark, table, monkeypatch):
    def make_df(*rows):
        return create_local_df(spark, rows, "van string, n int")

    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table.write(
        make_df(("kept", 1), ("changed", 1), ("changed", 2), ("gone", 1), (None, 1))
    )
    table.patch(
        make_df(("changed", 3), (None, 2), (None, 3)),
        [VEHICLE],
        cleared=make_df(("gone", 0)).select(VEHICLE),
    )
    table.patch(make_df(("changed", 4)).selectExpr(VEHICLE, "n + 0.5D AS n"), [VEHICLE])
    expected = [("kept", 1), ("changed", 4.5), (None, 2), (None, 3)]
    assert_rows(table.read(), expected)
    assert (
        pq.read_table(f"{table.path}/v000003").num_rows,
        table.unused_folders(),
    ) == (1, [])

    table.patch(make_df(), [VEHICLE], batch_id=7)
    assert_rows(spark.read.parquet(f"{table.path}/v000005"), expected)
    assert (table.note("batch_id"), len(table.unused_folders())) == (7, 4)


def test_small_patches_are_compacted_without_rewriting_large_table(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table.write(spark.range(50_000).selectExpr("id", "xxhash64(id) AS n"))
    for step in range(5):
        updates_df = create_local_df(spark, [(step % 2, step)], "id long, n long")
        table.patch(updates_df, ["id"], cleared=spark.range(10 + step, 11 + step))
        assert len(table.latest().used) <= 3 and table.latest().folders == ["v000001"]
    assert_rows(table.read().filter("id < 2 OR id BETWEEN 10 AND 14"), [(0, 4), (1, 3)])
    assert_rows(table.read(near=spark.range(1, 12, 10), keys=["id"]), [(1, 3)])
    assert table.read().count() == 49_995


def test_append_limits_folder_count_and_preserves_columns(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table.write(spark.range(1).selectExpr("id", "'first' AS note"))
    for step in range(1, 7):
        table.append(spark.range(step, step + 1), batch_id=step)
        assert len(table.latest().folders) <= 3 and table.note("batch_id") == step
    assert_rows(table.read(), [(0, "first"), *((step, None) for step in range(1, 7))])


def test_interrupted_write_preserves_previous_version(spark, table):
    table.write(spark.range(1))
    with stopped_before_commit("v000002"):
        table.write(spark.range(5))
    assert_rows(table.read(), [(0,)])
    assert table.unused_folders() == []
    assert table.write(spark.range(2)).count() == 2


def test_reading_uncommitted_table_raises(spark, table):
    with stopped_before_commit("v000001"):
        table.write(spark.range(5))
    with pytest.raises(InputError, match="no finished table"):
        read_table(spark, table.path)


def test_empty_partitioned_table_preserves_columns(spark, table):
    stored_df = table.write(spark.range(0).selectExpr("id", "'a' AS part"), ["part"])
    assert (stored_df.columns, stored_df.count()) == (["id", "part"], 0)


def test_fingerprint_changes_with_files_and_settings(spark, tmp_path):
    write_parquet_file(tmp_path / "a.parquet", x=[1])
    before = fingerprint(spark, [tmp_path], 0.8)
    assert (
        fingerprint(spark, [tmp_path], 0.8)
        == before
        != fingerprint(spark, [tmp_path], 0.7)
    )
    write_parquet_file(tmp_path / "b.parquet", x=[1])
    assert fingerprint(spark, [tmp_path], 0.8) != before


def test_table_fingerprint_changes_only_on_commit(spark, table):
    table.write(spark.range(1))
    before = fingerprint(spark, [table.path])
    with stopped_before_commit("v000002"):
        table.write(spark.range(2))
    assert fingerprint(spark, [table.path]) == before
    table.write(spark.range(2))
    assert fingerprint(spark, [table.path]) != before


def test_all_schema_errors_are_reported_together(spark, tmp_path):
    path = write_parquet_file(
        tmp_path / "a.parquet", **{VEHICLE: [1], TARGET: ["high"]}
    )
    with pytest.raises(InputError) as exc_info:
        READOUTS.read(spark, path, needs=["dauer_soc_1_s"])
    expected_errors = [
        f"{READOUT_ID} is absent",
        "dauer_soc_1_s is absent",
        "van is bigint",
        f"{TARGET} is string",
    ]
    assert all(message in str(exc_info.value) for message in expected_errors)


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(InputError, match="no Parquet files at .*nowhere"):
        READOUTS.read(spark, str(tmp_path / "nowhere"))


def test_accepts_integers_and_timezone_naive_timestamps(spark, tmp_path):
    columns = {
        READOUT_ID: ["r"],
        VEHICLE: ["v"],
        TARGET: [97],
        "readout_time": [datetime.datetime(1970, 1, 2)],
    }
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        df = READOUTS.read(spark, write_parquet_file(tmp_path / "a.parquet", **columns))
        assert_rows(df.selectExpr(TARGET, "unix_seconds(readout_time)"), [(97, 86_400)])


def test_checkpoints_and_results_use_configured_shared_folder(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    before = set(checkpoint_dir.glob("*/rdd-*"))
    materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) > before
    assert Path(new_folder(spark)).parent == checkpoint_dir


def test_cluster_without_shared_folder_raises():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SetupError, match=CHECKPOINT_SETTING):
        shared_folder(fake_spark)
