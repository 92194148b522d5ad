"""Run consecutive loads against one target and report the table state after each."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tillstar.functions.measures import money_sum
from tillstar.operators.frames import union_all
from tillstar.operators.lookup import lookup_join
from tillstar.plans.deliveries import (
    apply_delivery,
    apply_exports,
    summarize_table_changes,
)
from tillstar.plans.staging import ConstraintError
from tillstar.plans.star import Star, open_star
from tillstar.reports.load_checks import CONTROL_VALUES
from tillstar.schema import MESSAGE_ID, STAR_TABLE_NAMES
from tillstar.scratch import materialize, create_scratch_folder
from tillstar.sources.exports import CsvArchive
from tillstar.sources.tables import REJECTIONS, read_table
from tillstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_successive_deliveries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load half of the messages, then all of them, then the CSV exports, and report on each run.

    Each run is independent and determines what is already loaded from the target alone. Its
    records are treated as newer than all previously loaded data.
    """
    target = target or create_scratch_folder(spark, "target")
    messages = read_table(spark, data_dir, "sale_messages")
    loads = [
        partial(apply_delivery, rows=_filter_first_half(messages), supersede=True),
        partial(apply_delivery, rows=messages, supersede=True),
        partial(apply_exports, exports=CsvArchive.in_folder(data_dir)),
    ]
    reports = []
    for load_number, run_load in enumerate(loads, 1):
        star = open_star(spark, data_dir, target)
        before = star.tables()
        run_load(star)
        for name, after in star.tables().items():
            changes = summarize_table_changes(name, before[name], after)
            reports.append(changes.selectExpr(f"{load_number} AS delivery", "*"))
    return union_all(reports)


def strict_star_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the messages atomically; on a constraint violation, retry without the invalid ones.

    Returns a summary of the target after each attempt. `incremental_star_load` with `strict` makes
    only the first attempt and raises if it fails.
    """
    target = target or create_scratch_folder(spark, "target")
    messages = read_table(spark, data_dir, "sale_messages")
    open_star(spark, data_dir, target).warehouse.commit()
    try:
        apply_delivery(open_star(spark, data_dir, target), messages, strict=True)
    except ConstraintError as error:
        log.warning("Trying again without the offending messages: %s", error)
        star = open_star(spark, data_dir, target)
        failed_attempt = _summarize_attempt(star, 1, error.violations)
        invalid_ids = star.warehouse.read(REJECTIONS).select(*MESSAGE_ID)
        apply_delivery(
            star, messages.join(invalid_ids, list(MESSAGE_ID), "left_anti"), strict=True
        )
        return failed_attempt.unionByName(
            _summarize_attempt(Star(Warehouse(spark, target)), 2, {})
        )
    return _summarize_attempt(Star(Warehouse(spark, target)), 1, {})


def _filter_first_half(messages: DataFrame) -> DataFrame:
    """Return the messages at or below the midpoint of their partition's offset range."""
    midpoint = expr(
        "(CAST(min(msg_offset) AS decimal(20)) + max(msg_offset)) / 2 AS middle"
    )
    midpoints = materialize(messages.groupBy("msg_partition").agg(midpoint))
    joined_df = lookup_join(messages, {"msg_partition": midpoints})
    return joined_df.filter("msg_offset <= middle").drop("middle")


def _summarize_attempt(
    star: Star, attempt: int, violations: Mapping[str, int]
) -> DataFrame:
    return union_all(
        star.table(name).select(
            lit(attempt).alias("attempt"),
            lit(name).alias("table_name"),
            lit(not violations).alias("committed"),
            lit(violations.get(name, 0)).cast("bigint").alias("violations"),
            count("*").alias("row_count"),
            money_sum(expr(CONTROL_VALUES[name])).alias("control_total"),
        )
        for name in STAR_TABLE_NAMES
    )
