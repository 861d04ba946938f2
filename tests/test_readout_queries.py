"""Tests for readout integration, validation, correction and profiling against pandas references."""

import itertools

import numpy as np
import pandas as pd

from cellfade.queries import readouts as queries
from cellfade.schema import BLOCKS, READOUT_ID, TARGET, VEHICLE
from tests.support import plain
from tests.support.compare import assert_rows, to_pandas
from tests.support.plain import BINS, HEALTH_AND_BINS


def test_field_lab_integration(spark, folder):
    field_pdf = folder.table("readouts")
    lab_pdf = folder.table("lab_readouts")
    combined_pdf = pd.concat(
        [field_pdf.assign(origin="field"), lab_pdf.assign(origin="lab")]
    )
    columns = [
        "origin",
        READOUT_ID,
        VEHICLE,
        "readout_time",
        "test_protocol",
        TARGET,
        "innenwiderstand_mohm",
    ]
    expected = combined_pdf[columns].assign(
        n_missing=combined_pdf[BINS].isna().sum(axis=1)
    )
    assert_rows(queries.field_lab_integration(spark, str(folder)), expected)


def test_readout_validation(spark, folder):
    pdf = folder.table("readouts")
    ids = pdf[READOUT_ID].fillna("")
    violations = {
        "no_id": ids == "",
        "no_van": pdf[VEHICLE].fillna("") == "",
        "repeated_id": (ids != "") & ids.duplicated(keep=False),
        "missing_target": pdf[TARGET].isna(),
        "target_range": (pdf[TARGET] < 0) | (pdf[TARGET] > 100),
        "missing_bin": pdf[BINS].isna().any(axis=1),
        "negative_bin": (pdf[BINS] < 0).any(axis=1),
    }
    reasons = [
        list(itertools.compress(violations, flags))
        for flags in zip(*violations.values())
    ]
    is_valid = [not row_reasons for row_reasons in reasons]
    expected = pdf[[READOUT_ID, VEHICLE, "received_at"]].assign(
        is_valid=is_valid, reasons=reasons
    )
    assert_rows(queries.readout_validation(spark, str(folder)), expected)


def test_readout_upsert(spark, folder):
    assert_rows(
        queries.readout_upsert(spark, str(folder)), plain.expected_upsert_rows(folder)
    )


def test_variable_profile(spark, folder):
    expected = []
    for origin, pdf in (
        ("field", folder.table("readouts")),
        ("lab", folder.table("lab_readouts")),
    ):
        for name, values in pdf.select_dtypes("float").items():
            n_distinct = values.groupby(pdf[VEHICLE], dropna=False).nunique()
            counts = (values.count(), values.isna().sum(), (values == 0).sum())
            stats = (values.min(), values.max(), values.mean(), values.std())
            expected.append(
                (
                    origin,
                    name,
                    *counts,
                    *stats,
                    (n_distinct > 0).sum(),
                    (n_distinct > 1).sum(),
                )
            )
    assert_rows(queries.variable_profile(spark, str(folder)), expected)


def test_histogram_marginal_check(spark, folder):
    pdf, expected = folder.table("readouts"), []
    joint = pdf[BINS[10:70]].to_numpy().reshape(len(pdf), 10, 6)
    axes = (
        ("soc", BINS[:10], joint.sum(axis=2)),
        ("temperature", BINS[70:76], joint.sum(axis=1)),
    )
    for axis, marginal_columns, sums in axes:
        for k, name in enumerate(marginal_columns):
            comparisons = zip(pdf[READOUT_ID], pdf[VEHICLE], pdf[name], sums[:, k])
            expected += [
                (readout_id, van, axis, k + 1, a, b)
                for readout_id, van, a, b in comparisons
                if abs(a - b) > 60
            ]
    assert_rows(queries.histogram_marginal_check(spark, str(folder)), expected)


def test_approx_variable_quantiles(spark, folder):
    actual = to_pandas(queries.approx_variable_quantiles(spark, str(folder))).set_index(
        ["pack_type", "variable"]
    )
    by_pack_type = plain.add_vehicle_labels(folder.table("readouts"), folder).groupby(
        "pack_type"
    )
    assert len(actual) == len(by_pack_type) * len(HEALTH_AND_BINS)
    for (pack_type, pdf), name in itertools.product(by_pack_type, HEALTH_AND_BINS):
        row = actual.loc[pack_type, name]
        values = pdf[name].dropna()
        n_vehicles = pdf[VEHICLE][pdf[name] > 0].nunique()
        assert row.n_values == len(values)
        assert abs(row.n_vehicles - n_vehicles) <= max(2, 0.05 * n_vehicles)
        for column, probability in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            assert plain.is_quantile(row[column], values, probability, slack=0.005)


def test_counters_keep_accumulating_after_reset(spark, folder):
    readouts = folder.table("readouts")
    bins = readouts[BINS].where(readouts[BINS] >= 0)
    repaired = bins.copy()
    n_resets = np.zeros(len(readouts), dtype=int)
    for columns in map(list, BLOCKS.values()):
        snapshots = (
            bins[columns]
            .dropna()
            .groupby([readouts[VEHICLE], readouts.readout_time])
            .max()
        )
        previous = snapshots.groupby(level=0).shift()
        for (van, reset_time), offset in previous[
            (snapshots < previous).any(axis=1)
        ].iterrows():
            since_reset = (readouts[VEHICLE] == van) & (
                readouts.readout_time >= reset_time
            )
            repaired.loc[since_reset, columns] += offset
            n_resets[since_reset] += 1
    expected = zip(
        readouts[READOUT_ID],
        readouts[VEHICLE],
        readouts.readout_time,
        n_resets,
        repaired.to_numpy(),
    )
    assert n_resets.any()
    assert_rows(queries.counter_reset_repair_job(spark, str(folder)), expected)
