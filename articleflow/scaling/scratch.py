"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from articleflow.files import PARQUET_OPTIONS, hadoop_path

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    checkpoint_dir = tempfile.mkdtemp(prefix="articleflow-")
    atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_scope.get() or _get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, in ``target_session`` if given or else their own session.

    This truncates the lineage and pins nondeterministic values. It also gives the optimizer
    the actual size, which it uses to decide whether a join side can be broadcast.
    """
    location = new_scratch_location(rows.sparkSession, "rows")
    rows.write.options(**PARQUET_OPTIONS).parquet(location)
    return (
        (target_session or rows.sparkSession).read.schema(rows.schema).parquet(location)
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the context and delete it on exit."""
    scope_dir = new_scratch_location(spark, "scope")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, path = hadoop_path(spark, scope_dir)
        fs.delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Lineage is preserved, so lost blocks are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
