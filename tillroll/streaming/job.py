"""Query lifecycle management and sinks shared by all streaming jobs."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillroll.schemas import project_order_schema
from tillroll.scratch import cached
from tillroll.session import session_defaults, session_options
from tillroll.sources.decoding import decode_messages
from tillroll.sources.filesystem import Folder
from tillroll.sources.tables import (
    AppendTable,
    MergeFunction,
    UpsertTable,
    latest_per_key,
    empty_dataframe,
)

# Applied to a job's queries unless the session overrides them. State is stored on disk with changelog
# checkpointing, and session windows are merged before the shuffle to handle high-volume sellers.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Columns that sort messages in arrival order.
ARRIVAL_COLUMNS = ("arrived_at", "partition_id", "msg_offset")

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# Prefix of the empty marker folder that binds a checkpoint to its output. Readers ignore it.
_CHECKPOINT_MARKER_PREFIX = "_checkpoint-"


@dataclass(frozen=True)
class StreamJob:
    """A set of streaming queries that are ready to start, and a reader for their output.

    Restarting with the same checkpoint folder resumes the job where it stopped. A different
    checkpoint would reset the batch IDs and new batches would be mistaken for retries, so an
    ``output`` folder accepts only the checkpoint it was first written with.
    """

    spark: SparkSession
    writers: Mapping[str, DataStreamWriter]
    result: Callable[[], DataFrame]
    output: str | None = None

    def run(self, checkpoint: str, trigger_interval: str = "0 seconds") -> None:
        """Process messages as they arrive, until the job is stopped or one of its queries fails."""
        self._run(checkpoint, processingTime=trigger_interval)

    def catch_up(self, checkpoint: str) -> None:
        """Process all currently available messages, then stop."""
        self._run(checkpoint, availableNow=True)

    def with_side_output(self, name: str, side_job: "StreamJob") -> "StreamJob":
        """Return a copy of this job that also runs the main query of ``side_job``."""
        return replace(self, writers={**self.writers, name: side_job.writers["main"]})

    def _run(self, checkpoint: str, **trigger: str | bool) -> None:
        if self.output:
            _bind_checkpoint_to_output(
                Folder(self.spark, f"{checkpoint}/main"),
                Folder(self.spark, self.output),
            )
        queries = []
        try:
            with session_defaults(self.spark, STREAM_DEFAULTS):
                for name, writer in self.writers.items():
                    writer.option("checkpointLocation", f"{checkpoint}/{name}").trigger(
                        **trigger
                    )
                    queries.append(writer.start())
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()


def build_single_query_job(
    df: DataFrame,
    output: str | None,
    writer: DataStreamWriter,
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job with a single writer for ``df``. ``output`` is its output folder, if any."""
    return StreamJob(df.sparkSession, {"main": writer}, read_result, output)


def append_to_files(
    df: DataFrame, path: str, divided_by: Sequence[str] = ()
) -> StreamJob:
    """Build a job that appends each row of ``df`` to a Parquet table exactly once."""
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*divided_by)
    )

    def read_result() -> DataFrame:
        return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)

    return build_single_query_job(df, path, writer, read_result)


def for_each_batch(
    df: DataFrame,
    output: str | None,
    process_batch: Callable[[DataFrame, int], None],
    read_result: Callable[[], DataFrame],
    output_mode: str = "append",
) -> StreamJob:
    """Build a job that calls ``process_batch`` with each non-empty micro-batch and its batch ID.

    After a restart, the last batch may be reprocessed with the same ID.
    """
    # Spark disables AQE for stateful streams, but ``process_batch`` runs ordinary batch queries.
    batch_options = {_AQE_ENABLED_KEY: df.sparkSession.conf.get(_AQE_ENABLED_KEY)}

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        # count() consumes the whole batch exactly once, which commits the state.
        with cached(batch_df):
            if batch_df.count():
                with session_options(batch_df.sparkSession, batch_options):
                    process_batch(batch_df, batch_id)

    writer = df.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    return build_single_query_job(df, output, writer, read_result)


def append_per_batch(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame], path: str
) -> StreamJob:
    """Build a job that transforms each micro-batch and appends the result exactly once.

    All rows of a window are emitted in the same micro-batch, so ``transform`` may rank or regroup them.
    """
    spark = df.sparkSession
    table = AppendTable(
        spark, path, transform(empty_dataframe(spark, df.schema)).schema
    )
    return for_each_batch(
        df,
        path,
        lambda batch_df, batch_id: table.append(transform(batch_df), batch_id),
        table.read,
    )


def upsert_to_table(
    aggregated_df: DataFrame, path: str, key: Sequence[str]
) -> StreamJob:
    """Build a job that keeps a table in sync with a streaming aggregate by upserting changed rows."""
    table = UpsertTable(
        aggregated_df.sparkSession, path, aggregated_df.schema, latest_per_key(*key)
    )
    return for_each_batch(aggregated_df, path, table.upsert, table.read, "update")


def merge_into_table(df: DataFrame, path: str, merge: MergeFunction) -> StreamJob:
    """Build a job that maintains a table equal to ``merge`` applied to all rows so far.

    Each micro-batch is merged separately and upserted, with no streaming state or late-data cutoff.
    """
    spark = df.sparkSession
    table = UpsertTable(
        spark, path, merge(empty_dataframe(spark, df.schema)).schema, merge
    )
    return for_each_batch(
        df,
        path,
        lambda batch_df, batch_id: table.upsert(merge(batch_df), batch_id),
        table.read,
    )


def decode_watermarked_orders(
    messages: DataFrame,
    fields: Sequence[str],
    watermark_delay: str,
    keep: Column | None = None,
) -> DataFrame:
    """Decode the given order ``fields`` and filter by ``keep``. Every message advances the watermark.

    Spark would push a plain filter below the watermark, leaving windows open while only filtered-out
    messages arrive. Referencing the watermarked column in the filter prevents that pushdown.
    """
    orders = decode_messages(messages, project_order_schema(*fields)).withWatermark(
        "arrived_at", watermark_delay
    )
    return (
        orders
        if keep is None
        else orders.filter(F.when(keep, F.col("arrived_at")).isNotNull())
    )


def _bind_checkpoint_to_output(checkpoint: Folder, output: Folder) -> None:
    [marker] = checkpoint.find(f"{_CHECKPOINT_MARKER_PREFIX}*") or [
        f"{_CHECKPOINT_MARKER_PREFIX}{uuid.uuid4().hex}"
    ]
    if output.find(f"{_CHECKPOINT_MARKER_PREFIX}*") not in ([], [marker]):
        raise FileExistsError(f"'{output.path}' was written with another checkpoint")
    checkpoint.child(marker).create()
    output.child(marker).create()
