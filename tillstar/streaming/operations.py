"""Production monitoring and failure recovery checks for the star schema load."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit

from tillstar.plans.star import Star
from tillstar.reports.load_checks import compute_control_totals
from tillstar.scratch import create_scratch_folder
from tillstar.sources.topics import FolderTopic, Topic
from tillstar.sources.warehouse import Warehouse, open_target
from tillstar.streaming.job import current_stream_id, has_progress
from tillstar.streaming.star_load import StarLoad

log = logging.getLogger(__name__)

_MIN_BATCHES = 3
_BATCH_METRICS_COLUMNS = {
    "stream_id": "string",
    "batch_id": "bigint",
    "started_at": "double",
    "write_seconds": "double",
    "retries": "int",
    "backlog": "bigint",
    "records": "bigint",
    "dropped": "bigint",
    "facts": "bigint",
    "quarantined_facts": "bigint",
    "quarantined_products": "bigint",
    "unreadable_dates": "map<string, bigint>",
}


class MonitoredStarLoad(StarLoad):
    """A star schema load that also records the topic backlog after each batch."""

    def __init__(self, spark: SparkSession, topic: Topic, **options: Any):
        super().__init__(**options)
        self.topic = topic
        # Batches run in a cloned session, which has no access to the active query.
        self.streams = spark.streams

    def apply(self, warehouse: Warehouse, batch: DataFrame) -> dict[str, Any]:
        metrics = super().apply(warehouse, batch)
        stream_id = current_stream_id(warehouse.spark)
        consumed = warehouse.properties.setdefault("consumed", {})
        consumed[stream_id] = consumed.get(stream_id, 0) + metrics["records"]
        query = self.streams.get(stream_id)
        metrics["backlog"] = self.topic.backlog(
            warehouse.spark, query, consumed[stream_id]
        )
        return metrics


def get_load_history(warehouse: Warehouse) -> DataFrame:
    """Return one row per committed batch of a star schema load, which may still be running.

    `write_seconds` measures the time from receiving the batch until its output is visible,
    including retries. `backlog` is the number of unprocessed messages at that point.
    """
    return (
        warehouse.log(_BATCH_METRICS_COLUMNS)
        .filter("batch_id IS NOT NULL AND records IS NOT NULL")
        .selectExpr(
            "stream_id",
            "batch_id",
            "timestamp_seconds(started_at) AS started_at",
            "records AS messages",
            "dropped",
            "quarantined_facts",
            "quarantined_products",
            "aggregate(map_values(unreadable_dates), 0L, (a, b) -> a + b) AS unreadable_dates",
            "facts",
            "backlog",
            "write_seconds",
            "try_divide(records, write_seconds) AS messages_per_second",
            "retries",
        )
    )


def stream_load_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report backlog, throughput, latency and retries for each batch of the load at `target`.

    This reads the commit log, so the load may still be running. Missing backlog values are
    computed from the current message count in the data folder. Nothing is written unless the
    target has no commits, in which case a regular load of those messages is run first.
    """
    topic = FolderTopic.in_folder(data_dir)
    warehouse = open_target(spark, target)
    if not warehouse.version:
        warehouse = StarLoad().drain(topic.read_stream(spark), warehouse.root)
    consumed = F.sum("messages").over(
        Window.partitionBy("stream_id").orderBy("batch_id")
    )
    estimated_backlog = greatest(topic.read(spark).count() - consumed, lit(0))
    history = get_load_history(warehouse).withColumn(
        "backlog", coalesce("backlog", estimated_backlog)
    )
    return history.orderBy("started_at")


class PlannedStop(RuntimeError):
    """Raised deliberately between a write and its checkpoint to test stream recovery."""


class _FailingStarLoad(StarLoad):
    """Fails after writing its second batch, before Spark commits the batch to the checkpoint."""

    def write_batch(self, target: str, batch: DataFrame, batch_id: int) -> None:
        super().write_batch(target, batch, batch_id)
        if batch_id == 1:
            raise PlannedStop


def run_restart_drill(
    spark: SparkSession, topic: Topic, target: str, checkpoint_dir: str
) -> Star:
    """Load the topic, inject a failure between a write and its checkpoint, then restart twice.

    The first restart replays the failed batch and runs to completion. The second finds no new
    input. The resulting tables must match those of an uninterrupted load.
    """
    try:
        _FailingStarLoad().drain(topic.read_stream(spark), target, checkpoint_dir)
    except StreamingQueryException as error:
        if PlannedStop.__name__ not in str(error):
            raise
        log.info("Stopped as planned; restarting from %s", checkpoint_dir)
    StarLoad().drain(topic.read_stream(spark), target, checkpoint_dir)
    return Star(StarLoad().drain(topic.read_stream(spark), target, checkpoint_dir))


def stream_star_restart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the restart drill on the messages and return the star schema's control totals.

    The checkpoint is kept in the target, so any later star schema load resumes from it.
    """
    target = target or create_scratch_folder(spark, "target")
    topic = FolderTopic.in_folder(data_dir)
    checkpoint_dir = StarLoad.progress_in(target)
    if has_progress(spark, checkpoint_dir):
        topic = topic.for_load_at(spark, target)
    elif Star(Warehouse(spark, target)).is_empty:
        topic = topic.in_batches(spark, _MIN_BATCHES, target)
    return compute_control_totals(
        run_restart_drill(spark, topic, target, checkpoint_dir).tables()
    )
