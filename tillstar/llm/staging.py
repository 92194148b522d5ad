"""Staging tables for jobs whose shuffles are as large as the corpus."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from tillstar.scratch import (
    materialize_with_metrics,
    create_scratch_folder,
    scratch_scope,
)
from tillstar.session import with_settings

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each write's shuffle files as soon as it completes.

    Peak disk usage is then that of the job's largest step rather than the sum of all steps.
    """
    return with_settings(spark, {_SHUFFLE_CLEANUP: "true"})


def stage_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write `rows` to the shared scratch folder; return the staged table and aggregate metrics."""
    with shuffle_cleanup_enabled(rows.sparkSession):
        return materialize_with_metrics(rows, **metrics)


def stage_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    staged_df, metrics = stage_with_metrics(rows, count=count("*"))
    return staged_df, metrics["count"]


def staged(rows: DataFrame) -> DataFrame:
    return stage_and_count(rows)[0]


def staged_alone(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Write the result of `job` to scratch and delete its intermediate staging tables."""
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    with scratch_scope(), shuffle_cleanup_enabled(spark):
        job().write.parquet(path)
    return spark.read.parquet(path)
