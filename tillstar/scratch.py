"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing an intermediate result truncates its lineage in a way that survives executor loss,
enables column pruning downstream, and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillstar.session import is_local
from tillstar.sources.files import OwnedFolder

_scope: ContextVar[list[OwnedFolder] | None] = ContextVar("scratch_scope", default=None)

NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
FAST_PARQUET_OPTIONS = {
    **NO_SUCCESS_FILE,
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
"""Writer options that avoid encoding and statistics overhead for data read only once or twice."""


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`), required except in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the enclosing `scratch_scope` or application ends."""
    folder = OwnedFolder(spark, get_checkpoint_dir(spark), f"tillstar-{label}")
    scope = _scope.get()
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders created inside the block and delete them on exit."""
    folders: list[OwnedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it back."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.options(**FAST_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get
