"""Idempotent micro-batch sinks that write each row exactly once across restarts.

Spark replays any batch whose completion it did not record. Each table commit therefore stores its batch id,
and batches that are already committed are skipped. The checkpoint lives inside the table's directory, so
the two always stay together.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cellfade.errors import InputError
from cellfade.operators.batches import create_local_df
from cellfade.sources.files import join
from cellfade.sources.tables import Table
from cellfade.sources.workspace import materialize
from cellfade.streaming.arrivals import FileStreamSource

# Sentinel batch id for a table created before the stream's first batch.
BEFORE_FIRST_BATCH = -1

# State grows with the fleet or the input, so keep it off-heap unless the session configures another state store.
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class Sink:
    """A table sink that commits each micro-batch exactly once.

    Rows are upserted on ``keys``, or appended if there are no keys. If the new rows depend on the existing
    ones, ``reconcile(existing_df, batch_df)`` computes them. The existing rows are pruned to roughly
    the batch's keys, so a small batch causes only a small shuffle regardless of table size.
    """

    table: Table
    keys: Sequence[str] = ()
    reconcile: Callable[[DataFrame, DataFrame], DataFrame] | None = None

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a batch unless it has already been committed."""
        last_batch_id = self.table.note("batch_id")
        if last_batch_id is None:
            self.table.write(batch_df, batch_id=batch_id)
        elif batch_id <= last_batch_id:
            # A replayed batch must still be evaluated so that the stream updates its state store.
            batch_df.write.format("noop").mode("append").save()
        elif self.reconcile:
            batch_df = materialize(batch_df)
            self.table.patch(
                self.reconcile(self.table.read(batch_df, self.keys), batch_df),
                self.keys,
                batch_id=batch_id,
            )
        elif self.keys:
            self.table.patch(batch_df, self.keys, batch_id=batch_id)
        else:
            self.table.append(batch_df, batch_id=batch_id)


def run_stream(
    source: FileStreamSource,
    stream_df: DataFrame,
    sink: Sink,
    transform_batch: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, _: batch_df,
    output_mode: str = "append",
) -> DataFrame:
    """Run a stream derived from ``source``, writing ``transform_batch(batch_df, batch_id)`` to the sink for each batch.

    Returns the sink's table. An invalid file fails the stream before any batch that could contain it is committed.
    """
    input_errors = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            source.check_new_files()
        except InputError as error:
            input_errors.append(error)
            raise
        sink.add(transform_batch(batch_df, batch_id), batch_id)

    poll_seconds = source.pace.poll_seconds
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    query = _start(
        stream_df.sparkSession,
        writer.option("checkpointLocation", join(sink.table.path, "_checkpoint")),
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if input_errors:
            raise input_errors[0] from None
        raise
    finally:
        query.stop()
    if sink.table.latest() is None:
        process_batch(
            create_local_df(stream_df.sparkSession, [], stream_df.schema),
            BEFORE_FIRST_BATCH,
        )
    return sink.table.read()


def _start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query, defaulting to RocksDB state. It copies the session config on start, so the override is temporary."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        return writer.start()
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
