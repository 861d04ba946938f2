"""Tests for final streaming output tables against pandas batch results over the full input."""

import numpy as np
import pandas as pd

from cellfade.queries import streams
from cellfade.schema import READOUT_ID, TARGET, VEHICLE
from cellfade.streaming.readouts import forecast_fade
from tests.support import plain
from tests.support.compare import assert_rows, collect_rows
from tests.support.fits import assert_fits
from tests.support.plain import BINS, HEALTH_AND_BINS


def get_non_delete_changes(folder):
    changes = (
        folder.table("readout_updates")
        .drop_duplicates("update_id")
        .dropna(subset=READOUT_ID)
    )
    return changes[changes.change_type != "delete"]


def test_readout_intake(spark, folder):
    pdf = folder.table("readouts").dropna(subset=READOUT_ID)
    pdf = pdf.sort_values(
        ["received_at", TARGET, "readout_time", VEHICLE], na_position="first"
    )
    received_times = pdf.groupby(READOUT_ID).received_at
    expected = pdf[[READOUT_ID, VEHICLE, "readout_time", "received_at", TARGET]].assign(
        first_received_at=received_times.transform("min"),
        n_deliveries=received_times.transform("size"),
    )
    assert_rows(
        streams.stream_readout_intake(spark, str(folder)),
        expected.drop_duplicates(READOUT_ID, keep="last"),
    )


def test_readout_change_feed(spark, folder):
    assert_rows(
        streams.stream_readout_changes(spark, str(folder)),
        plain.expected_upsert_rows(folder),
    )


def test_vehicle_health(spark, folder):
    pdf = folder.table("readouts").dropna(subset=[VEHICLE, "readout_time"])
    expected = []
    for van, history in plain.group_by_vehicle(pdf[pdf[TARGET].between(0, 100)]):
        history = history.sort_values(
            ["readout_time", "received_at", TARGET], ascending=[True, False, True]
        )
        first, last = history.drop_duplicates("readout_time")[
            ["readout_time", TARGET]
        ].to_numpy()[[0, -1]]
        expected.append((van, *first, *last, first[1] - last[1]))
    assert_rows(streams.stream_latest_vehicle_state(spark, str(folder)), expected)


def test_running_correlations(spark, folder):
    expected = []
    for van, pdf in plain.group_by_vehicle(folder.table("readouts")):
        counts = pdf.dropna(subset=TARGET)[BINS].count()
        expected += [
            (van, *cell)
            for cell in zip(
                BINS, counts, plain.matrix(pdf[HEALTH_AND_BINS], "pearson")[0, 1:]
            )
        ]
    assert_rows(streams.stream_vehicle_correlation(spark, str(folder)), expected)


def test_weekly_health(spark, folder):
    pdf = plain.add_vehicle_labels(
        folder.table("readouts").dropna(subset="readout_time"), folder
    )
    pdf = pdf.assign(
        week=[
            (time - pd.Timedelta(days=time.weekday())).date()
            for time in pdf.readout_time
        ]
    )
    expected = [
        (
            *key,
            len(week_pdf),
            (
                week_pdf.received_at - week_pdf.readout_time > pd.Timedelta(hours=24)
            ).sum(),
            week_pdf[BINS].isna().any(axis=1).sum(),
            week_pdf[TARGET][week_pdf[TARGET].between(0, 100)].mean(),
        )
        for key, week_pdf in pdf.groupby(["week", "pack_type"])
    ]
    assert_rows(streams.stream_weekly_health(spark, str(folder)), expected)


def test_scoring_with_stored_models(spark, folder):
    by_vehicle = dict(plain.group_by_vehicle(folder.table("readouts")))
    changes = get_non_delete_changes(folder)
    expected = []
    for seed, members in plain.supplied_groups(folder).items():
        models = {
            van: plain.fit_pls_model(pdf, members)[1] for van, pdf in by_vehicle.items()
        }
        records = changes[["update_id", READOUT_ID, VEHICLE, seed]].itertuples(
            index=False
        )
        for (update_id, readout_id, van, seed_value), x in zip(
            records, changes[members].to_numpy()
        ):
            uses_model = models.get(van) is not None and not np.isnan(x).any()
            score = plain.apply_pls(models[van], x) if uses_model else seed_value
            expected.append(
                (
                    update_id,
                    f"pls_n{len(members)}_{seed}",
                    readout_id,
                    van,
                    uses_model,
                    score,
                )
            )
    assert_rows(streams.stream_readout_scoring(spark, str(folder)), expected)


def test_histogram_fits_for_incoming_readouts(spark, folder):
    key_columns = ("update_id", READOUT_ID, VEHICLE)
    fitted_df = streams.stream_histogram_fit(spark, str(folder)).select(
        *key_columns, "family", "peak_bins", "pars"
    )
    assert_fits(
        collect_rows(fitted_df),
        plain.extract_histograms(get_non_delete_changes(folder), keep=key_columns),
    )


def test_fade_forecasts(spark, folder, tmp_path):
    forecasts_df = forecast_fade(
        spark, folder.path("readouts"), str(tmp_path), health_limit=90
    )
    assert_rows(
        forecasts_df,
        plain.compute_fade_forecasts(folder.table("readouts"), 90),
        tolerance=1e-6,
    )
