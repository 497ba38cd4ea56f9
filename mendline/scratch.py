"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage, and gives the optimizer accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from mendline.location import Location, resolve_location, temporary_folder
from mendline.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> Location:
    """Return the checkpoint directory. If it is unset, only a local session falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="mendline-"))
        checkpoint_dir = sc.getCheckpointDir()
    return resolve_location(spark, checkpoint_dir)


def new_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Return a unique folder path under the scratch root."""
    return get_scratch_root(spark) / f"mendline/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. DataFrames that read them can't be used afterwards.

    Tables materialized outside a scope are retained, because a returned DataFrame may still depend on them.
    """
    with temporary_folder(get_scratch_root(spark) / "mendline", "scope") as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def _new_staging_folder(spark: SparkSession) -> Location:
    scope = _scratch_scope.get()
    return scope / uuid4().hex if scope else new_scratch_folder(spark, "stage")


def write_measured(
    frame: DataFrame, folder: Location, **measures: Column
) -> dict[str, Any]:
    """Write Parquet to a new folder and return the ``rows`` count and ``measures``, observed in the same pass."""
    observation = Observation()
    aggregates = [
        column.alias(name)
        for name, column in {"rows": count(lit(1)), **measures}.items()
    ]
    frame.observe(observation, *aggregates).write.parquet(folder.uri)
    return observation.get


def materialize(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to scratch storage and read it back, using the ``reader`` session if given."""
    folder = _new_staging_folder(frame.sparkSession)
    frame.write.parquet(folder.uri)
    return (reader or frame.sparkSession).read.schema(frame.schema).parquet(folder.uri)


def materialize_with_metrics(
    frame: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the metrics from :func:`write_measured`."""
    folder = _new_staging_folder(frame.sparkSession)
    metrics = write_measured(frame, folder, **measures)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.uri), metrics
