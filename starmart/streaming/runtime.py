"""Write streams to snapshot tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starmart.session import use_default_settings
from starmart.sources.listing import get_listing_settings
from starmart.storage import files
from starmart.storage.scratch import read_parquet, new_scratch_path, scratch_scope
from starmart.storage.snapshot import Snapshot

_CHECKPOINT = "_checkpoint"
# State grows without bound when there is no watermark, so keep it on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job that resumes from its checkpoint on each start."""

    spark: SparkSession
    writer: DataStreamWriter

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background with a trigger such as ``processingTime="1 minute"``."""
        with use_default_settings(
            self.spark, _STATE_SETTINGS | get_listing_settings(self.spark)
        ):
            return self.writer.trigger(**trigger).start()

    def catch_up(self) -> StreamingQuery:
        """Process all available data, then stop."""
        # File listing uses the session's current settings, not those in effect when the query started.
        with use_default_settings(self.spark, get_listing_settings(self.spark)):
            query = self.start(availableNow=True)
            query.awaitTermination()
        return query


def create_foreach_batch_job(
    stream_df: DataFrame,
    path: str,
    apply_batch: Callable[[Snapshot, DataFrame], None],
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamJob:
    """Create a job that applies each micro-batch of new or updated rows to the tables at ``path``.

    The batch ID is committed atomically with the batch's changes, which makes writes idempotent:
    a batch replayed after a failure is skipped if it was already committed.

    Args:
        stream_df: The streaming DataFrame.
        path: Base path for the tables and the stream's checkpoint.
        apply_batch: Callback that updates the tables. Its input is materialized, so it can be read repeatedly.
        prepare: Batch-only transformations to apply before the rows are materialized.
    """
    spark = stream_df.sparkSession

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Replayed micro-batches must still be computed, or Spark's state store would miss their updates.
            prepared_df = prepare(batch_df)
            scratch_path = new_scratch_path(spark, "micro-batch")
            prepared_df.write.options(**files.DELTA_ENCODING).parquet(
                scratch_path, compression=files.COMPRESSION
            )
            snapshot = Snapshot(spark, path)
            if batch_id > snapshot.notes.get("last_micro_batch", -1):
                apply_batch(
                    snapshot, read_parquet(spark, prepared_df.schema, [scratch_path])
                )
                snapshot.compact_when_due()
                snapshot.notes["last_micro_batch"] = batch_id
                snapshot.publish()

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{path}/{_CHECKPOINT}"
    )
    return StreamJob(spark, writer.foreachBatch(commit_batch))


def consume_new_file_uris(snapshot: Snapshot) -> DataFrame:
    """Return the ``uri`` of each file the stream has discovered since the saved offset, and advance the offset.

    The offset is persisted when the snapshot is published. URIs come from the file source's metadata log
    in the checkpoint, which avoids listing directories again.
    """
    start_offset = offset = snapshot.notes.get("source_logs_read", 0)
    log_paths = []
    log_dir = f"{snapshot.path}/{_CHECKPOINT}/sources/0"
    while suffixes := [
        suffix
        for suffix in ("", ".compact")
        if files.exists(snapshot.spark, f"{log_dir}/{offset}{suffix}")
    ]:
        log_paths.append(files.escape_glob(f"{log_dir}/{offset}{suffixes[0]}"))
        offset += 1
    snapshot.notes["source_logs_read"] = offset
    entries = snapshot.spark.read.json(log_paths, "path string, batchId bigint")
    return entries.filter(col("batchId") >= start_offset).select(
        col("path").alias("uri")
    )
