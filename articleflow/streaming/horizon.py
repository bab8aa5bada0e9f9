"""Deduplicate texts only while they keep recurring within a time horizon, so that the state stays bounded.

A watermark would also bound the state, but it drops records that arrive after its threshold. Here those late
records are still counted: they take a slower path through the stored runs, which the rest of the batch avoids.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from articleflow.functions.dates import micros
from articleflow.operators.messages import deliveries
from articleflow.operators.runs import RUN_SCHEMA, as_runs, merge_runs
from articleflow.scaling.bounded import prefilter
from articleflow.scaling.scratch import cached, materialize
from articleflow.sources.store import Store
from articleflow.streaming.arrivals import (
    read_arrival_log,
    log_arrivals,
    prefilter_log_by_time,
)
from articleflow.streaming.runner import run_into_store

HORIZON = timedelta(hours=4)
LATENESS = timedelta(days=3)

RUNS_TABLE = "runs"
MEMORY_TABLE = "memory"
_RUN_KEYS = ["doc_key", "first_seen"]


def dedup_within_horizon(
    records: DataFrame,
    location: str,
    checkpoint: str,
    every: str | None = None,
    horizon: timedelta = HORIZON,
    lateness: timedelta = LATENESS,
) -> StreamingQuery:
    """Maintain the ``runs`` table: one row per text and run, with its first and last timestamps and ``records`` count.

    The ``memory`` table holds the active runs, which can still be extended. A run is evicted from it once the
    latest record is more than ``horizon`` plus ``lateness`` past the run's end.
    """

    def process_batch(batch: DataFrame, store: Store) -> None:
        _extend_runs(_log_new_records(batch, store), store, horizon, lateness)

    arrivals = deliveries(records, []).select(
        "record_id", "doc_key", col("kafka_timestamp").alias("time")
    )
    return run_into_store(arrivals, process_batch, location, checkpoint, every)


def _log_new_records(batch: DataFrame, store: Store) -> DataFrame:
    """Return the batch's distinct records, excluding replays, and log only their IDs and timestamps."""
    new_records = materialize(batch.distinct(), store.spark)
    log = read_arrival_log(store)
    if log is not None:
        new_records = materialize(
            new_records.join(
                prefilter_log_by_time(log, new_records), "record_id", "left_anti"
            )
        )
    log_arrivals(store, new_records.select("record_id", "time"))
    return new_records


def _filter_runs_by_doc_key(runs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    return prefilter(runs, doc_keys.select("doc_key")).join(
        doc_keys, "doc_key", "left_semi"
    )


def _extend_runs(
    new_records: DataFrame, store: Store, horizon: timedelta, lateness: timedelta
) -> None:
    time_micros = unix_micros("time")
    last_seen_micros = unix_micros("last_seen")
    max_time_micros = new_records.agg(F.max(time_micros)).first()[0]
    previous_cutoff = store.properties.get("forgotten_before")
    is_late = (
        lit(False)
        if previous_cutoff is None
        else F.min(time_micros) - micros(horizon) < previous_cutoff
    )
    doc_keys = new_records.groupBy("doc_key").agg(is_late.alias("is_late"))
    active_runs = store.read(MEMORY_TABLE, RUN_SCHEMA)

    affected_runs = active_runs.join(
        doc_keys.filter("NOT is_late"), "doc_key", "left_semi"
    )
    if not doc_keys.filter("is_late").isEmpty():
        affected_runs = materialize(
            affected_runs.unionByName(
                _filter_runs_by_doc_key(
                    store.read(RUNS_TABLE), doc_keys.filter("is_late")
                )
            )
        )

    with cached(
        merge_runs(affected_runs.unionByName(as_runs(new_records)), horizon)
    ) as merged_runs:
        superseded_runs = affected_runs.join(merged_runs, _RUN_KEYS, "left_anti")
        store.upsert(
            RUNS_TABLE,
            merged_runs.sortWithinPartitions("doc_key"),
            _RUN_KEYS,
            remove=superseded_runs,
        )
        if max_time_micros is not None:
            cutoff = max_time_micros - micros(horizon + lateness)
            cutoff = cutoff if previous_cutoff is None else max(cutoff, previous_cutoff)
            updated_state = active_runs.join(
                affected_runs, _RUN_KEYS, "left_anti"
            ).unionByName(merged_runs)
            store.replace(
                MEMORY_TABLE, updated_state.filter(last_seen_micros >= cutoff)
            )
            store.properties["forgotten_before"] = cutoff
