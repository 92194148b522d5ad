"""Maintain a daily sales summary incrementally, without rescanning the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstar.functions.measures import TOTALS, merged_totals, sale_totals
from tillstar.operators.records import extract_sales
from tillstar.plans.ledger import InputBatch
from tillstar.sources.tables import read_table
from tillstar.sources.warehouse import Table, open_target


def _merge_daily_totals(days: DataFrame) -> DataFrame:
    return days.groupBy("sale_date").agg(
        *merged_totals(), F.sum("new_sales").alias("new_sales")
    )


DAILY_SUMMARY = Table(
    "daily_summary",
    {"sale_date": "date", **TOTALS, "new_sales": "bigint"},
    merge=_merge_daily_totals,
)


def refresh_daily_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the valid sales from the messages into the summary by sale date.

    The first run initialises the summary from the fact table, and `new_sales` counts the sales
    added by messages since then. The merge is idempotent: already loaded messages have no effect.
    """
    warehouse = open_target(spark, target)
    if DAILY_SUMMARY not in warehouse:
        daily_totals_df = (
            read_table(spark, data_dir, "fact_sales")
            .groupBy("sale_date")
            .agg(*sale_totals())
        )
        warehouse.replace(
            DAILY_SUMMARY, daily_totals_df.withColumn("new_sales", lit(0))
        )
        warehouse.commit()
    input_batch = InputBatch(warehouse, read_table(spark, data_dir, "sale_messages"))
    for group, messages_df in input_batch.unloaded([DAILY_SUMMARY.name]):
        daily_totals_df = (
            extract_sales(messages_df).groupBy("sale_date").agg(*sale_totals())
        )
        warehouse.append(
            DAILY_SUMMARY, daily_totals_df.withColumn("new_sales", col("sales"))
        )
        input_batch.note_loaded(group)
        warehouse.commit()
    return warehouse.read(DAILY_SUMMARY).selectExpr(
        "*",
        "CASE new_sales WHEN 0 THEN 'unchanged' WHEN sales THEN 'inserted' ELSE 'updated' END"
        " AS action",
    )
