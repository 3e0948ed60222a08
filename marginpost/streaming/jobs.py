"""Shared helpers for starting streaming queries and processing micro-batches exactly once.

Duplicate and late rows can arrive with unbounded delay, so no job sets a watermark. State is
therefore retained indefinitely, in RocksDB unless the session configures another state store.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marginpost.folders import Folder
from marginpost.scale.staging import create_scratch_folder, scratch_scope, stage
from marginpost.sinks.tables import Table
from marginpost.sinks.versions import VersionedTable

_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = Lock()


@dataclass(frozen=True)
class RunningJob:
    """A handle to a started streaming job.

    Every job takes a trigger ``interval`` such as '1 minute'. Without one, it processes the
    available data and stops. Restarting with the same output folder resumes from the checkpoint.

    Attributes:
        queries: The job's streaming queries.
        result: Callable that reads the output written so far.
    """

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the job's output."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        """Stop the job. An interrupted micro-batch is replayed on restart."""
        for query in self.queries:
            query.stop()


def append_to(
    df: DataFrame, output: Folder, name: str, interval: str | None
) -> RunningJob:
    """Append a stream to a Parquet table. Spark's file sink guarantees exactly-once writes."""
    path = (output / name).path
    query = _start_query(
        df.writeStream.format("parquet").option("path", path), output, name, interval
    )
    return RunningJob(
        [query], lambda: output.spark.read.schema(df.schema).parquet(path)
    )


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: Folder,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch of new or updated rows and its batch id.

    The batch is staged, so it can be read multiple times. ``process_batch`` must be idempotent
    because the last batch may be replayed after a restart.
    """
    spark = output.spark

    def stage_and_process(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            path = create_scratch_folder(spark, "batch").path
            batch.write.parquet(path)
            # Use the caller's session: the stream's cloned session disables adaptive execution.
            process_batch(spark.read.schema(batch.schema).parquet(path), batch_id)

    writer = df.writeStream.outputMode("update").foreachBatch(stage_and_process)
    return _start_query(writer, output, name, interval)


def upsert_into(
    table: VersionedTable, aggregates: DataFrame, output: Folder, interval: str | None
) -> RunningJob:
    """Keep a table in sync with a streaming aggregate by upserting only the changed groups."""

    def upsert_batch(updates: DataFrame, _: int) -> None:
        table.upsert(updates)

    query = for_each_batch(
        aggregates, upsert_batch, output, table.folder.name, interval
    )
    return RunningJob([query], table.read)


def write_batch(table: Table, df: DataFrame, batch_id: int) -> None:
    """Write to a table partitioned by ``batch_id``. A replayed batch overwrites its partition."""
    table.replace_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("long")))


def add_to_totals(table: VersionedTable, deltas: DataFrame, batch_id: int) -> None:
    """Add a batch's deltas to the stored totals and delete groups whose ``n_lines`` drops to zero.

    Each total stores the id of the last batch applied to it, which makes replays idempotent.
    """
    key_columns = list(table.key)
    value_columns = [name for name in deltas.columns if name not in key_columns]
    rows = stage(deltas.withColumn("batch_id", F.lit(batch_id).cast("long")))
    affected_keys = rows.select(*key_columns)
    if table.exists():
        stored_totals = table.read_for(affected_keys)
        already_applied = stored_totals.filter(F.col("batch_id") >= batch_id)
        rows = stored_totals.unionByName(
            rows.join(already_applied, key_columns, "left_anti")
        )
    totals = rows.groupBy(*key_columns).agg(
        *(F.sum(name).alias(name) for name in value_columns),
        F.max("batch_id").alias("batch_id"),
    )
    table.upsert(totals.filter(F.col("n_lines") > 0), affected_keys)


def _start_query(
    writer: DataStreamWriter, output: Folder, name: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", (output / "_checkpoints" / name).path)
    with _state_store_defaults(output.spark):
        return writer.trigger(**trigger).start()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Set state store defaults temporarily, since a query copies the session config at startup."""
    with _settings_lock:
        unset_keys = [
            key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, _STATE_STORE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
