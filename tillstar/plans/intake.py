"""Write parser output to tables: accepted records, dropped messages and constraint violations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from tillstar.functions.measures import observed_count_if
from tillstar.operators.parsing import parse_messages
from tillstar.operators.records import (
    CONSTRAINED_TABLES,
    VIOLATION_COLUMNS,
    parse_typed_records,
    cast_cells,
)
from tillstar.plans.staging import (
    ConstraintError,
    find_rule_violations,
    build_dead_letters,
)
from tillstar.schema import MESSAGE_ID, RECORD_FIELDS
from tillstar.sources.tables import DEAD_LETTERS, QUARANTINE, read_table
from tillstar.sources.warehouse import Table, save

log = logging.getLogger(__name__)

_UNROUNDED_FIELDS = {
    name: "double" if sql_type.startswith("decimal") else sql_type
    for name, sql_type in RECORD_FIELDS.items()
}
SALE_RECORDS = Table("sale_records", {**MESSAGE_ID, **_UNROUNDED_FIELDS})


def parse_sale_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write each accepted message as a typed 49-field record, before load filters or constraints.

    Amounts are not rounded. Logs the accepted and dropped message counts.
    """
    parsed_df = parse_messages(read_table(spark, data_dir, "sale_messages"))
    metrics = Observation()
    accepted = col("accepted")
    records = cast_cells(parsed_df, _UNROUNDED_FIELDS).observe(
        metrics,
        observed_count_if(accepted).alias("accepted"),
        observed_count_if(~accepted).alias("dropped"),
    )
    saved_df = save(records.filter(accepted), SALE_RECORDS, target)
    log.info("Accepted %(accepted)d messages and dropped %(dropped)d", metrics.get)
    return saved_df


def dropped_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every message that the parser drops to the dead-letter table, with the reason."""
    parsed_df = parse_messages(read_table(spark, data_dir, "sale_messages"))
    saved_df = save(build_dead_letters(parsed_df), DEAD_LETTERS, target)
    return saved_df.select(*MESSAGE_ID, "reason", "missing_keys", "msg_value")


def constraint_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Write one quarantine row per message and violated star schema constraint.

    With `strict`, the table is still written, and the run then fails if it is not empty.
    """
    messages = read_table(spark, data_dir, "sale_messages")
    saved_df = save(
        find_rule_violations(parse_typed_records(messages, CONSTRAINED_TABLES)),
        QUARANTINE,
        target,
    )
    if strict and (
        violation_counts := dict(saved_df.groupBy("rule").count().collect())
    ):
        raise ConstraintError(violation_counts)
    return saved_df.select(*MESSAGE_ID, *VIOLATION_COLUMNS)
