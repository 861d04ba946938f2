"""Shared working directory for checkpoints and for results with no explicit output path."""

import atexit
import shutil
import tempfile
import threading
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from cellfade.errors import SetupError
from cellfade.sources.files import join

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.RLock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out. It gets a temporary folder that
    lasts as long as the Python process.
    """
    with _setup_lock:
        shared_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if shared_dir:
            return shared_dir
        if not spark.sparkContext.master.startswith("local"):
            raise SetupError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="cellfade-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        spark.sparkContext.setCheckpointDir(shared_dir)
        return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return join(shared_folder(spark), f"cellfade-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it is computed once and survives executor loss."""
    spark = df.sparkSession
    with _setup_lock:
        shared_dir = shared_folder(spark)
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
        if checkpoint_dir is None or urlparse(shared_dir).path not in checkpoint_dir:
            spark.sparkContext.setCheckpointDir(shared_dir)
    return df.checkpoint()
