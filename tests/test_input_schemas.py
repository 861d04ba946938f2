"""Test schema drift across input files: every job either preserves the data or raises a descriptive error."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cellfade import InputError
from cellfade.plans import intake, refresh
from cellfade.schema import TARGET
from cellfade.sources.inputs import READOUTS
from cellfade.streaming import feed, readouts
from cellfade.streaming.arrivals import Pace
from cellfade.streaming.sinks import Sink
from tests.support.compare import assert_rows
from tests.support.plain import BINS
from tests.support.sessions import settings

SOURCE_TARGET = "speicher_soh_%"
READOUT_STREAMS = (
    readouts.take_in_readouts,
    readouts.track_vehicle_health,
    readouts.forecast_fade,
    readouts.track_vehicle_correlations,
    readouts.monitor_weekly_health,
)


@pytest.fixture
def deliver(spark, tmp_path):
    def write(name, *tables):
        (tmp_path / name).mkdir(exist_ok=True)
        for table in tables:
            pq.write_table(
                table,
                tmp_path / name / f"{len(list((tmp_path / name).iterdir()))}.parquet",
            )
        return str(tmp_path / name)

    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield write


def split_with_schema_drift(table):
    """Split a table in half, with a populated ``service_note`` and an undeclared column in the second half only."""
    table, midpoint = table.drop_columns("service_note"), len(table) // 2
    marker_values = pa.repeat("kept", len(table) - midpoint)
    return table[:midpoint], table[midpoint:].append_column(
        "service_note", marker_values
    ).append_column("firmware", marker_values)


def n_kept(df):
    return df.filter("service_note = 'kept' AND firmware = 'kept'").count()


def test_batch_jobs_merge_schemas_across_files(spark, tiny, deliver):
    first, second = split_with_schema_drift(tiny.arrow("readouts"))
    path = deliver("readouts", first, second)
    output = deliver("output")
    assert sum(map(n_kept, intake.validate_readouts(spark, path, output))) == len(
        second
    )
    assert n_kept(
        intake.integrate_readouts(spark, path, tiny.path("lab_readouts"), output)
    ) == len(second)
    empty_feed_path = deliver("feed", tiny.arrow("readout_updates")[:0])
    assert n_kept(
        refresh.upsert_readouts(spark, path, [empty_feed_path], output)
    ) == len(second)


def test_streams_merge_schemas_across_files(spark, tiny, deliver):
    feed_path = deliver("feed", *split_with_schema_drift(tiny.arrow("readout_updates")))
    output = deliver("output")
    streamed_df = feed.follow_changes(
        spark, tiny.path("readouts"), feed_path, output, Pace(files_per_batch=1)
    )
    assert (
        n_kept(streamed_df)
        == n_kept(
            refresh.upsert_readouts(spark, tiny.path("readouts"), [feed_path], output)
        )
        > 0
    )


def test_stream_fails_on_new_column_and_ingests_it_after_restart(spark, tiny, deliver):
    first, second = split_with_schema_drift(tiny.arrow("readouts"))
    path = deliver("readouts", first)
    output = deliver("output")
    original_add = Sink.add

    def add_and_deliver(sink, rows, batch_id):
        original_add(sink, rows, batch_id)
        if sink.keys:
            deliver("readouts", second)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        InputError, match="firmware; restart"
    ):
        patch.setattr(Sink, "add", add_and_deliver)
        readouts.take_in_readouts(spark, path, output, Pace(poll_seconds=1))
    single_run_df = readouts.take_in_readouts(spark, path, deliver("at_once"))
    assert (
        n_kept(readouts.take_in_readouts(spark, path, output))
        == n_kept(single_run_df)
        > 0
    )


@pytest.mark.parametrize("job", READOUT_STREAMS, ids=lambda job: job.__name__)
def test_stream_requires_target_column_and_accepts_custom_name(
    spark, tiny, deliver, job
):
    renamed_path = deliver(
        "readouts", tiny.arrow("readouts").rename_columns({TARGET: SOURCE_TARGET})
    )
    extra_args = (
        [tiny.path("vehicles")] if job is readouts.monitor_weekly_health else []
    )
    with pytest.raises(InputError, match=f"{TARGET} is absent"):
        job(spark, renamed_path, *extra_args, deliver("refused"))
    actual = job(
        spark, renamed_path, *extra_args, deliver("renamed"), target=SOURCE_TARGET
    )
    assert_rows(
        actual.drop(*BINS),
        job(spark, tiny.path("readouts"), *extra_args, deliver("usual")).drop(*BINS),
    )


def test_batch_jobs_require_target_column_and_accept_custom_name(spark, tiny, deliver):
    renamed_path = deliver(
        "readouts", tiny.arrow("readouts").rename_columns({TARGET: SOURCE_TARGET})
    )
    with pytest.raises(InputError, match=f"{TARGET} is absent"):
        intake.validate_readouts(spark, renamed_path, deliver("output"))
    valid_df, _ = intake.validate_readouts(
        spark, renamed_path, deliver("output"), SOURCE_TARGET
    )
    assert_rows(
        valid_df,
        intake.validate_readouts(spark, tiny.path("readouts"), deliver("usual"))[0],
    )


def test_stream_accepts_empty_directory_and_rejects_missing_path(spark, deliver):
    assert_rows(
        readouts.forecast_fade(
            spark, deliver("empty"), deliver("output"), target=SOURCE_TARGET
        ),
        [],
    )
    with pytest.raises(InputError, match="no file or folder"):
        readouts.forecast_fade(spark, f"{deliver('empty')}/nowhere", deliver("output"))


def test_rejects_conflicting_column_types_across_files(spark, tiny, deliver):
    table = tiny.arrow("readouts")
    string_target_table = table.drop_columns(TARGET).append_column(
        TARGET, pa.repeat("high", len(table))
    )
    with pytest.raises(InputError, match="different types"):
        READOUTS.read(spark, deliver("readouts", table, string_target_table))
