"""Tests that streams repartition by vehicle when it reduces shuffle size, without changing results."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellfade.operators.skew import GROUP_ROWS_SETTING
from cellfade.schema import VEHICLE
from cellfade.sources.inputs import READOUTS
from cellfade.sources.tables import Table
from cellfade.streaming.arrivals import DEFAULT_STREAM_OPTIONS, Pace
from cellfade.streaming.backlog import repartition_by_vehicle_if_cheaper
from cellfade.streaming.readouts import track_vehicle_correlations
from tests.support import plain
from tests.support.compare import assert_rows
from tests.support.sessions import settings, measure_shuffle_bytes


@pytest.fixture
def deliver(spark, tmp_path):
    """Yield a function that appends rows to the input directory as `n_files` files, each read by its own task."""
    input_dir = tmp_path / "readouts"
    input_dir.mkdir()

    def write_files(rows, n_files):
        for indices in np.array_split(np.arange(len(rows)), n_files):
            pq.write_table(
                rows.take(indices),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        return str(input_dir)

    with settings(spark, {"spark.sql.files.openCostInBytes": "1g"}):
        yield write_files


@pytest.fixture
def is_gathered(spark, tmp_path):
    def is_repartitioned(path, options=DEFAULT_STREAM_OPTIONS):
        df = READOUTS.read(spark, path)
        return (
            repartition_by_vehicle_if_cheaper(
                df, path, Table(spark, str(tmp_path), "output"), options, 15
            )
            is not df
        )

    return is_repartitioned


def test_running_correlations_shuffle_one_set_of_moments_per_vehicle(
    spark, large, deliver, tmp_path
):
    path = deliver(large.arrow("readouts"), 8)
    repartitioned_df = READOUTS.read(spark, path).repartition(VEHICLE)
    baseline_bytes = measure_shuffle_bytes(
        spark, repartitioned_df.write.format("noop").mode("append").save
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: track_vehicle_correlations(spark, path, str(tmp_path / "output"))
    )
    assert shuffle_bytes < 2 * baseline_bytes


def test_dirty_rows_count_once_across_runs_with_and_without_repartitioning(
    spark, damaged, deliver, is_gathered, tmp_path
):
    rows = damaged.arrow("readouts")
    output_path = str(tmp_path / "correlations")
    expected = []
    for van, history in plain.group_by_vehicle(damaged.table("readouts")):
        values = history[plain.HEALTH_AND_BINS]
        counts = values.dropna(subset=values.columns[0])[plain.BINS].count()
        expected += [
            (van, *cell)
            for cell in zip(plain.BINS, counts, plain.matrix(values, "pearson")[0, 1:])
        ]
    with settings(spark, {GROUP_ROWS_SETTING: 24}):
        assert_rows(
            track_vehicle_correlations(spark, str(tmp_path / "readouts"), output_path),
            [],
        )
        assert_rows(
            track_vehicle_correlations(spark, deliver(rows[:0], 1), output_path), []
        )
        path = deliver(rows[100:], 8)
        assert is_gathered(path)
        track_vehicle_correlations(spark, path, output_path)
        assert_rows(
            track_vehicle_correlations(spark, deliver(rows[:100], 1), output_path),
            expected,
        )


def test_repartition_splits_heavy_key_across_partitions(
    spark, large, deliver, tmp_path
):
    rows = large.arrow("readouts")
    vehicle_ids = pa.array(
        rows[VEHICLE].to_pylist(), mask=np.arange(len(rows)) % 3 == 0
    )
    path = deliver(rows.drop_columns(VEHICLE).append_column(VEHICLE, vehicle_ids), 8)
    with settings(
        spark, {GROUP_ROWS_SETTING: 200, "spark.sql.adaptive.enabled": False}
    ):
        repartitioned_df = repartition_by_vehicle_if_cheaper(
            READOUTS.read(spark, path),
            path,
            Table(spark, str(tmp_path)),
            DEFAULT_STREAM_OPTIONS,
            15,
        )
        counts_pdf = (
            repartitioned_df.groupBy(VEHICLE, F.spark_partition_id().alias("task"))
            .count()
            .toPandas()
        )
    assert counts_pdf.groupby("task")["count"].sum().max() < len(rows) / 4
    assert counts_pdf.groupby(VEHICLE).size().median() == 1


def test_skips_repartition_when_input_is_clustered_by_vehicle(
    sample, deliver, is_gathered
):
    assert not is_gathered(deliver(sample.arrow("readouts").sort_by(VEHICLE), 8))


def test_skips_repartition_when_rows_are_larger_than_partial_aggregates(
    sample, deliver, is_gathered
):
    rows = sample.arrow("readouts").drop_columns(VEHICLE)
    assert not is_gathered(
        deliver(rows.append_column(VEHICLE, pa.repeat("taxi", len(rows))), 8)
    )


def test_repartition_decision_considers_only_files_in_same_batch(
    spark, sample, deliver, is_gathered, tmp_path
):
    path = deliver(sample.arrow("readouts"), 8)
    assert is_gathered(path)
    assert not is_gathered(path, Pace(files_per_batch=1)) and not is_gathered(
        path, Pace(poll_seconds=1)
    )
    Table(spark, str(tmp_path), "output").write(spark.range(1))
    assert not is_gathered(path)
    assert is_gathered(deliver(sample.arrow("readouts"), 8))
