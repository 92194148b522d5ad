"""End-to-end pipeline: publish CSV exports, load the star schema and build validation reports."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillstar.plans.publish import publish
from tillstar.plans.star import Star
from tillstar.reports.load_checks import row_counts, top_countries
from tillstar.scratch import create_scratch_folder, scratch_scope
from tillstar.sources.exports import CsvArchive, Exports
from tillstar.sources.topics import FolderTopic
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.star_load import StarLoad

log = logging.getLogger(__name__)


class CheckReports(NamedTuple):
    row_counts: dict[str, int]
    top_countries: DataFrame


def load_exports(spark: SparkSession, exports: Exports, target: str) -> CheckReports:
    """Publish the exports, stream them into a new star schema at `target`, and check the result.

    Messages pass through a temporary topic folder for this run, which preserves file order.
    The load starts only after publishing succeeds. An existing star schema is replaced unless
    no exports are found.
    """
    if not Star(Warehouse(spark, target)).is_empty and not exports.count(spark):
        raise FileNotFoundError(
            f"no {exports.pattern} in {exports.path}; the star stays as it is"
        )
    with scratch_scope():
        topic = FolderTopic(create_scratch_folder(spark, "topic"))
        publish(spark, exports, topic)
        checkpoint_dir = create_scratch_folder(spark, "progress")
        warehouse = StarLoad(replace=True).drain(
            topic.read_stream(spark), target, checkpoint_dir
        )
    tables = Star(warehouse).tables()
    counts = dict(row_counts(tables).collect())
    log.info("Rows per table: %s", counts)
    return CheckReports(
        counts, top_countries(tables["fact_sales"], tables["dim_customer"])
    )


def csv_to_revenue_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the full pipeline on the archived CSV exports and return the top ten countries."""
    target = target or create_scratch_folder(spark, "target")
    return load_exports(spark, CsvArchive.in_folder(data_dir), target).top_countries
