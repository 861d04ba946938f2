"""Test helpers for temporary Spark config overrides, fault injection and shuffle metrics."""

import json
import tempfile
from contextlib import contextmanager
from pathlib import Path

import pytest

from cellfade.sources.files import Location


@contextmanager
def settings(spark, values: dict):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@contextmanager
def stopped_before_commit(version_folder: str):
    """Inject a failure between writing and committing ``version_folder``, and assert that the job raises it."""
    original_create_text = Location.create_text

    def fail_on_commit(location, content):
        if version_folder in location.path:
            raise RuntimeError("stopped by the test")
        original_create_text(location, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Location, "create_text", fail_on_commit)
        yield


def measure_shuffle_bytes(spark, action) -> int:
    """Run ``action`` and return the total shuffle bytes written by its jobs, read from a temporary event log."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_args = jvm.scala.Option.empty(), jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", *log_args, conf, sc.hadoopConfiguration()
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            action()
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "log").read_text().split("\n")[:-1])
        write_metrics = (
            event["Task Metrics"]["Shuffle Write Metrics"]
            for event in events
            if "Task Metrics" in event
        )
        return sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics)
