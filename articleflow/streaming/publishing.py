"""Streaming jobs that poll feeds and publish raw payloads and relayed envelopes to the article topic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from articleflow.operators.envelopes import lines_to_records, payloads_to_records
from articleflow.operators.feeds import build_all_payloads
from articleflow.plans.collection import poll_feeds
from articleflow.scaling.scratch import scratch_scope
from articleflow.sources.http import Transport
from articleflow.sources.topic import FolderTopic, Topic
from articleflow.streaming.runner import require_exclusive_output_folder, start


def poll_on_schedule(
    feeds: DataFrame,
    terms: DataFrame,
    location: str,
    checkpoint: str,
    every: str | None = None,
    transport: Transport | None = None,
) -> StreamingQuery:
    """Poll the feeds in the static table ``(feed_id, feed_kind, url)`` on each trigger and append the responses to a folder.

    The batch ID is used as the tick, so search term rotation survives restarts. A poll that is
    replayed after a restart is recorded as a separate fetch.
    """

    def poll(_: DataFrame, batch_id: int) -> None:
        with scratch_scope(feeds.sparkSession):
            fetches = poll_feeds(
                feeds.withColumn("tick", lit(batch_id).cast("long")), terms, transport
            )
            fetches.write.mode("append").parquet(location)

    rate_stream = (
        feeds.sparkSession.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    return start(rate_stream.writeStream.foreachBatch(poll), checkpoint, every)


def ingest_feeds(
    fetches: DataFrame,
    uploads: DataFrame,
    topic: Topic,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish one message per article in the raw responses and uploads; invalid ones go to the dead-letter queue."""
    return _publish(
        payloads_to_records(build_all_payloads(fetches, uploads)),
        topic,
        checkpoint,
        every,
    )


def relay_envelopes(
    lines: DataFrame, topic: Topic, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Publish one message per article in the pushed and polled envelopes; malformed lines go to the dead-letter queue."""
    return _publish(lines_to_records(lines), topic, checkpoint, every)


def _publish(
    records: DataFrame, topic: Topic, checkpoint: str, every: str | None
) -> StreamingQuery:
    if isinstance(topic, FolderTopic):
        require_exclusive_output_folder(
            records.sparkSession, topic.location, checkpoint
        )
    return start(topic.writer(records), checkpoint, every)
