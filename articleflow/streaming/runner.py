"""Helpers to start streaming queries and commit their micro-batches to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from articleflow import files
from articleflow.scaling.scratch import scratch_scope
from articleflow.sources.store import Store


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start the query with trigger interval ``every``, or with an ``availableNow`` trigger if none is given."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def require_exclusive_output_folder(
    spark: SparkSession, folder: str, checkpoint: str
) -> None:
    """Raise ``ValueError`` if a new query targets a folder that another query has written to.

    Spark's file sink would treat the other query's batch IDs as already committed and silently skip those batches.
    """
    if files.last_glob_match(
        spark, f"{folder}/_spark_metadata/[0-9]*"
    ) and not files.exists(spark, f"{checkpoint}/offsets"):
        raise ValueError(
            f"{folder} is written by a stream with another checkpoint than {checkpoint}"
        )


def get_stream_id(spark: SparkSession) -> str:
    """Return the running query's ID, which is stable for the life of its checkpoint. Only valid inside a micro-batch."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def run_into_store(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Store], None],
    location: str,
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Stage each micro-batch's changes with ``process_batch`` and commit them together with the batch ID.

    Spark replays a batch if the job stopped before its checkpoint was written. The stored batch ID
    makes replays idempotent. ``process_batch`` must consume the entire batch and should read it only once.
    """
    spark, last_version = stream.sparkSession, 0

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_version
        store = Store(spark, location, last_version)
        committed = store.properties.get("batches", {})
        if batch_id <= committed.get(get_stream_id(spark), -1):
            # A replayed batch must still be evaluated, or Spark would not save the state of stateful operators.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            process_batch(batch_df, store)
        store.merge_small_folders()
        store.commit(batches=committed | {get_stream_id(spark): batch_id})
        last_version = store.version

    return start(
        stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch),
        checkpoint,
        every,
    )
