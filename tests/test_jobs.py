"""End-to-end tests of job outputs, reruns, recovery from interruption and changed inputs."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellfade import InputError, Selection
from cellfade.operators.changes import summarize_changes
from cellfade.operators.scores import unpivot_scores
from cellfade.plans import end_to_end, features, fits, intake, matrices, models, refresh
from cellfade.schema import READOUT_ID, SHAPE_PARAMETERS, TARGET, VEHICLE
from cellfade.sources.tables import Table
from tests.support import plain
from tests.support.compare import assert_rows, to_pandas, collect_rows
from tests.support.sessions import stopped_before_commit

HISTOGRAM_INPUTS = ("readouts", "field_corr", "lab_corr")
SHAPE_INPUTS = ("shape_readouts", "field_corr_pvfit", "lab_corr_pvfit")


def paths(folder, *names):
    return [folder.path(name) for name in names]


def count_commits(output):
    """Return the number of commits for each table in the output directory."""
    return {
        table.name: len(list(table.glob("v*/_COMMIT.json")))
        for table in output.iterdir()
    }


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def stored(spark, output):
    return lambda name: Table(spark, str(output), name).read()


@pytest.fixture
def feeds(tiny_damaged, tmp_path):
    """Split the change feed into two files, with the older changes in the second, and return their paths."""
    changes = tiny_damaged.arrow("readout_updates").sort_by(
        [("update_id", "descending")]
    )
    midpoint = len(changes) // 2
    pq.write_table(changes[:midpoint], tmp_path / "first.parquet")
    pq.write_table(changes[midpoint:], tmp_path / "second.parquet")
    return [str(tmp_path / "first.parquet"), str(tmp_path / "second.parquet")]


def test_feature_job_accepts_persisted_matrices(spark, tiny, output, stored):
    matrices.build_field_matrix(spark, tiny.path("readouts"), str(output))
    matrices.build_lab_matrix(spark, tiny.path("lab_readouts"), str(output))
    matrix_df = stored("field_correlation")
    assert [row[0] for row in collect_rows(matrix_df)] == matrix_df.columns[1:]

    features.build_histogram_features(
        spark, *paths(tiny, *HISTOGRAM_INPUTS), str(output)
    )
    matrix_paths = [
        str(output / name) for name in ("field_correlation", "lab_correlation")
    ]
    features.build_histogram_features(
        spark, tiny.path("readouts"), *matrix_paths, str(output)
    )
    groups = plain.groups(
        *(
            plain.to_square_matrix(plain.fleet_cells(tiny.table(name)))
            for name in ("readouts", "lab_readouts")
        )
    )
    assert_rows(
        stored("histogram_features"),
        plain.build_feature_table(tiny.table("readouts"), groups),
    )


def test_shape_job_accepts_persisted_shape_matrix(spark, tiny, output):
    shapes_path = tiny.path("shape_readouts")
    matrices.build_shape_matrix(spark, shapes_path, str(output))
    matrix_path = str(output / "shape_correlation")
    result = features.build_shape_features(
        spark, shapes_path, matrix_path, tiny.path("lab_corr_pvfit"), str(output)
    )
    unpacked = plain.unpack_shapes(tiny.table("shape_readouts"))
    groups = plain.groups(
        plain.to_square_matrix(plain.fleet_cells(unpacked)),
        plain.supplied_matrices(tiny, "_pvfit")[1],
    )
    assert_rows(result, plain.build_feature_table(unpacked, groups))


def test_job_fails_before_writing_when_matrix_lacks_target(spark, tiny, output):
    with pytest.raises(InputError, match="field_corr.*capacity is absent"):
        inputs = paths(tiny, *HISTOGRAM_INPUTS)
        features.build_histogram_features(
            spark, *inputs, str(output), Selection(target="capacity")
        )
    assert not output.exists()


def test_feature_datasets_resume_and_rebuild_only_when_their_inputs_change(
    spark, tiny, output, tmp_path
):
    readouts_path = tmp_path / "readouts.parquet"
    pq.write_table(tiny.arrow("readouts"), readouts_path)
    inputs = [str(readouts_path), *paths(tiny, "field_corr", "lab_corr", *SHAPE_INPUTS)]

    def build_and_count_commits(**thresholds):
        features.build_feature_datasets(
            spark, *inputs, str(output), Selection(**thresholds)
        )
        return [count for _, count in sorted(count_commits(output).items())]

    with stopped_before_commit("histogram_features_correlation/v000001"):
        build_and_count_commits()
    assert build_and_count_commits() == [1, 1, 1, 1]
    pq.write_table(tiny.arrow("readouts")[:100], readouts_path)
    assert build_and_count_commits() == [2, 2, 1, 1]
    assert build_and_count_commits(corr_lim=0.85) == [3, 3, 2, 2]


def test_rerun_with_new_thresholds_reuses_matrices(spark, tiny, output):
    inputs = paths(tiny, "readouts", "lab_readouts")
    with stopped_before_commit("lab_field_features/v000001"):
        end_to_end.extract_histogram_features(spark, *inputs, str(output))
    end_to_end.extract_histogram_features(
        spark, *inputs, str(output), Selection(colin_lim=0.95)
    )
    assert count_commits(output) == {
        "field_correlation": 1,
        "lab_correlation": 1,
        "lab_field_groups": 2,
        "lab_field_features": 1,
        "lab_field_features_correlation": 1,
    }


def test_resumed_backfill_fits_only_pending_months(spark, tiny, output, tmp_path):
    lab_path = str(tmp_path / "lab.parquet")
    pq.write_table(tiny.arrow("lab_readouts")[:16], lab_path)

    def list_partition_months(folders):
        return [
            path.name[-7:]
            for name in folders
            for path in output.glob(f"monthly_fits/{name}/readout_month=*")
        ]

    with stopped_before_commit("monthly_fits/v000004"):
        fits.backfill_fits(spark, lab_path, str(output))
    intermediate_commit = Table(spark, str(output), "monthly_fits").latest()
    assert (
        len(intermediate_commit.folders) == 3
        and list_partition_months(intermediate_commit.folders)
        == intermediate_commit.notes["months"]
    )
    resumed_df = fits.backfill_fits(spark, lab_path, str(output))
    final_commit = Table(spark, str(output), "monthly_fits").latest()
    assert final_commit.folders[
        :3
    ] == intermediate_commit.folders and list_partition_months(
        final_commit.folders
    ) == sorted(
        set(final_commit.notes["months"])
    )
    assert count_commits(output) == {
        "monthly_readouts": 1,
        "monthly_fits": len(final_commit.folders),
    }
    assert_rows(
        resumed_df.drop("peak_bins"),
        fits.backfill_fits(spark, lab_path, str(tmp_path / "unbroken")).drop(
            "peak_bins"
        ),
    )


def test_backfill_preserves_readouts_with_extreme_timestamps(
    spark, tiny, output, tmp_path
):
    lab = tiny.arrow("lab_readouts")[:3]
    timestamps = pa.array(
        [-(10**15), 17 * 10**14, 3 * 10**17], pa.timestamp("us", "UTC")
    )
    pq.write_table(
        lab.drop_columns("readout_time").append_column("readout_time", timestamps),
        tmp_path / "lab.parquet",
    )
    fits_df = fits.backfill_fits(spark, str(tmp_path / "lab.parquet"), str(output))
    assert_rows(
        fits_df.select(fits.MONTH), [("1938-04",), ("2023-11",), ("+11476-08",)]
    )


def test_every_input_row_is_valid_or_quarantined_unchanged(spark, tiny_damaged, output):
    input_df = spark.read.parquet(tiny_damaged.path("readouts"))
    valid_df, quarantined_df = intake.validate_readouts(
        spark, tiny_damaged.path("readouts"), str(output)
    )
    assert valid_df.count() and quarantined_df.count()
    assert sorted(
        map(repr, collect_rows(valid_df.union(quarantined_df.drop("reasons"))))
    ) == sorted(map(repr, collect_rows(input_df)))


def test_integrated_table_is_partitioned_by_origin_and_readable_by_feature_job(
    spark, tiny, output
):
    combined_df = intake.integrate_readouts(
        spark, *paths(tiny, "readouts", "lab_readouts"), str(output)
    )
    assert {folder.name for folder in output.glob("field_lab_readouts/*/origin=*")} == {
        "origin=field",
        "origin=lab",
    }
    assert set(combined_df.columns) == {
        "origin",
        *tiny.table("readouts"),
        *tiny.table("lab_readouts"),
    }
    inputs = [
        str(output / "field_lab_readouts"),
        *paths(tiny, "field_corr", "lab_corr"),
    ]
    expected = plain.build_feature_table(
        to_pandas(combined_df), plain.supplied_groups(tiny)
    )
    assert_rows(
        features.build_histogram_features(spark, *inputs, str(output)), expected
    )


def test_parameter_table_has_one_column_per_stored_value(spark, tiny_damaged, output):
    params_df = fits.build_shape_parameters(
        spark, tiny_damaged.path("shape_readouts"), str(output)
    )
    assert len(SHAPE_PARAMETERS) == 692
    assert_rows(params_df, plain.unpack_shapes(tiny_damaged.table("shape_readouts")))


def test_incremental_upsert_resumes_after_interruption_and_is_idempotent(
    spark, tiny_damaged, feeds, output, stored
):
    readouts_path = tiny_damaged.path("readouts")
    refresh.upsert_readouts(spark, readouts_path, feeds[:1], str(output))
    with stopped_before_commit("stored_readouts/v"):
        refresh.upsert_readouts(spark, readouts_path, feeds, str(output))
    merged_df = refresh.upsert_readouts(spark, readouts_path, feeds, str(output))
    assert_rows(summarize_changes(merged_df), plain.expected_upsert_rows(tiny_damaged))
    assert (
        stored("quarantined_changes").count()
        == tiny_damaged.table("readout_updates")[READOUT_ID].isna().sum()
    )

    commits_before = count_commits(output)
    refresh.upsert_readouts(spark, readouts_path, feeds, str(output))
    assert count_commits(output) == commits_before


def test_incremental_score_refresh_matches_full_recompute(
    spark, tiny_damaged, feeds, output
):
    inputs = paths(tiny_damaged, *HISTOGRAM_INPUTS)
    refresh.refresh_scores(spark, *inputs, feeds[:1], str(output))
    with stopped_before_commit("histogram_features/v"):
        refresh.refresh_scores(spark, *inputs, feeds, str(output))
    current_readouts = plain.apply_upserts(
        tiny_damaged.table("readouts"), tiny_damaged.table("readout_updates")
    )
    expected = plain.build_feature_table(
        current_readouts, plain.supplied_groups(tiny_damaged)
    )
    for _ in range(2):
        assert_rows(
            refresh.refresh_scores(spark, *inputs, feeds, str(output)).drop(
                "refreshed"
            ),
            expected,
        )
    assert count_commits(output)["histogram_features"] == 3


def test_incremental_run_preserves_earlier_feed_without_rereading_it(
    spark, tiny_damaged, feeds, output
):
    readouts_path, *matrix_paths = paths(tiny_damaged, *HISTOGRAM_INPUTS)
    for feed_path in feeds:
        merged_df = refresh.upsert_readouts(
            spark, readouts_path, [feed_path], str(output)
        )
        scores_df = refresh.refresh_scores(
            spark, readouts_path, *matrix_paths, [feed_path], str(output)
        )
        correlations_df = refresh.refresh_correlations(
            spark, readouts_path, [feed_path], str(output)
        )
        Path(feed_path).write_text("made unreadable by the test")
    current_readouts = plain.apply_upserts(
        tiny_damaged.table("readouts"), tiny_damaged.table("readout_updates")
    )
    assert_rows(summarize_changes(merged_df), plain.expected_upsert_rows(tiny_damaged))
    assert_rows(
        scores_df.drop("refreshed"),
        plain.build_feature_table(
            current_readouts, plain.supplied_groups(tiny_damaged)
        ),
    )
    expected = [
        (name, r.mean(), r.count())
        for name, r in plain.health_correlations(current_readouts).items()
    ]
    assert_rows(correlations_df.select("variable", "r_after", "n_after"), expected)


def test_interrupted_refresh_recovers_on_next_feed(spark, tiny_damaged, feeds, output):
    inputs = paths(tiny_damaged, *HISTOGRAM_INPUTS)
    with stopped_before_commit("histogram_features/v000002"):
        refresh.refresh_scores(spark, *inputs, feeds[1:], str(output))
    current_readouts = plain.apply_upserts(
        tiny_damaged.table("readouts"), tiny_damaged.table("readout_updates")
    )
    expected = plain.build_feature_table(
        current_readouts, plain.supplied_groups(tiny_damaged)
    )
    assert_rows(
        refresh.refresh_scores(spark, *inputs, feeds[:1], str(output)).drop(
            "refreshed"
        ),
        expected,
    )


def test_discarding_merged_feeds_requires_explicit_rebuild(
    spark, tiny, tiny_damaged, feeds, output
):
    refresh.upsert_readouts(spark, tiny_damaged.path("readouts"), feeds, str(output))
    new_args = (tiny.path("readouts"), [tiny.path("readout_updates")], str(output))
    with pytest.raises(InputError, match="rebuild"):
        refresh.upsert_readouts(spark, *new_args)
    assert_rows(
        summarize_changes(refresh.upsert_readouts(spark, *new_args, rebuild=True)),
        plain.expected_upsert_rows(tiny),
    )


def test_repaired_readouts_preserve_columns_and_are_readable_downstream(
    spark, tiny, output
):
    repaired = to_pandas(
        intake.repair_counter_resets(spark, tiny.path("readouts"), str(output))
    )
    assert list(repaired) == [*tiny.table("readouts"), "n_resets"]
    repaired_path = str(output / "repaired_readouts")
    assert_rows(
        matrices.build_field_matrix(spark, repaired_path, str(output)).cells,
        plain.fleet_cells(repaired),
    )
    scores_df = features.build_histogram_features(
        spark, repaired_path, *paths(tiny, "field_corr", "lab_corr"), str(output)
    )
    assert_rows(
        scores_df, plain.build_feature_table(repaired, plain.supplied_groups(tiny))
    )


def test_global_pca_without_groups_has_no_score_columns(spark, tiny, output):
    inputs = paths(tiny, *HISTOGRAM_INPUTS)
    features_df = features.build_global_pca_features(
        spark, *inputs, str(output), Selection(corr_lim=1)
    )
    assert (
        features_df.columns == [READOUT_ID] and unpivot_scores(features_df).count() == 0
    )


def test_correlation_refresh_is_idempotent(spark, tiny, output):
    inputs = (tiny.path("readouts"), [tiny.path("readout_updates")], str(output))
    first_result = collect_rows(refresh.refresh_correlations(spark, *inputs))
    commits_before = count_commits(output)
    assert_rows(refresh.refresh_correlations(spark, *inputs), first_result)
    assert count_commits(output) == commits_before


def test_estimated_matrix_is_exact_for_sampled_vehicles(spark, sample, output, stored):
    cells = matrices.estimate_field_matrix(
        spark, sample.path("readouts"), str(output), one_in=10, at_least=20
    )
    readouts = sample.table("readouts")
    sampled_ids = [
        vehicle_id for (vehicle_id,) in collect_rows(stored("sampled_vehicles"))
    ]
    expected = plain.mean_cells(
        readouts[readouts[VEHICLE].isin(sampled_ids)], plain.HEALTH_AND_BINS, "spearman"
    )
    assert_rows(cells, [(*cell, 20) for cell in expected])


def test_held_out_vehicles_do_not_leak_into_saved_model(
    spark, sample, output, stored, tmp_path
):
    predictions = to_pandas(
        models.learn_health_from_histograms(spark, sample.path("readouts"), str(output))
    )
    eval_rows = predictions[predictions[TARGET].between(0, 100)]
    mae = (eval_rows.predicted_soh - eval_rows[TARGET]).abs().mean()
    assert_rows(
        stored("histogram_health_errors").drop("baseline_mae"), [(len(eval_rows), mae)]
    )

    model = collect_rows(stored("histogram_health_model"))
    readouts = sample.arrow("readouts")
    train = readouts.filter(
        ~np.isin(readouts[VEHICLE].to_pylist(), list(predictions[VEHICLE].unique()))
    )
    pq.write_table(train, tmp_path / "training.parquet")
    models.learn_health_from_histograms(
        spark, str(tmp_path / "training.parquet"), str(output)
    )
    assert_rows(stored("histogram_health_model"), model)
