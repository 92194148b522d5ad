"""Data quality audits for topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    timestamp_diff,
    to_date,
    when,
)

from tillstar.functions.measures import money_sum
from tillstar.functions.text import sql_string_array
from tillstar.operators.frames import filter_without_pushdown, stack_cases
from tillstar.operators.lookup import lookup_join
from tillstar.operators.ordered import look_back, max_before
from tillstar.operators.parsing import with_json_keys
from tillstar.operators.records import (
    TABLE_FILTERS,
    is_quarantined,
    is_written,
    parse_typed_records,
)
from tillstar.schema import (
    DIMENSIONS,
    FACT_TABLE,
    RECORD_FIELDS,
    SENT_AT_KEY,
    SOURCE_FILE_KEY,
)
from tillstar.scratch import materialize
from tillstar.sources.tables import read_table

_OUTCOMES = ("dropped", "skipped", "quarantined", "written")


def sink_routing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages dropped, skipped, quarantined and written for each star schema table."""
    return count_routing_outcomes(read_table(spark, data_dir, "sale_messages"))


def count_routing_outcomes(messages: DataFrame) -> DataFrame:
    """Return one row per table, with four outcome counts that sum to the total message count."""
    key_fields = {**{d.table: d.key_field for d in DIMENSIONS}, FACT_TABLE: "id"}
    routes = {
        table: {
            "outcome": expr(f"""CASE WHEN NOT accepted THEN 'dropped'
                         WHEN NOT {TABLE_FILTERS[table]} THEN 'skipped'
                         WHEN {is_quarantined(table)} THEN 'quarantined'
                         ELSE 'written' END"""),
            "key": expr(f"if({is_written(table)}, CAST({key} AS string), NULL)"),
        }
        for table, key in key_fields.items()
    }
    all_tables = messages.sparkSession.sql(
        f"SELECT explode({sql_string_array(routes)}) AS table_name"
    )
    return (
        parse_typed_records(messages)
        .select(stack_cases("table_name", routes))
        .unionByName(all_tables, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            *[
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in _OUTCOMES
            ],
            count_distinct("key").alias("distinct_keys"),
        )
    )


def source_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many messages from each source CSV file are written to the fact table."""
    return summarize_source_files(read_table(spark, data_dir, "sale_messages"))


def summarize_source_files(messages: DataFrame) -> DataFrame:
    """Return message and fact counts, revenue, and first and last send times per source file.

    Messages that have no file name or are not JSON objects are grouped under a null `source_file`.
    """
    records = parse_typed_records(messages, [FACT_TABLE], extra_keys=[SOURCE_FILE_KEY])
    is_sale = expr(is_written(FACT_TABLE))
    return records.groupBy(col(SOURCE_FILE_KEY).alias("source_file")).agg(
        count("*").alias("messages"),
        count_if("accepted").alias("accepted"),
        count_if(is_sale).alias("facts"),
        money_sum(when(is_sale, col("sale_total_price"))).alias("revenue"),
        F.min("msg_ts").alias("first_sent"),
        F.max("msg_ts").alias("last_sent"),
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected top-level message keys per day, relative to the fixed schema."""
    return detect_schema_drift(read_table(spark, data_dir, "sale_messages"))


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Return one row per day and missing or unexpected key, for messages that are JSON objects.

    There are few distinct key sets, so messages are aggregated by key set before the comparison.
    """
    expected = expr(sql_string_array([*RECORD_FIELDS, SOURCE_FILE_KEY, SENT_AT_KEY]))
    messages = with_json_keys(messages)
    key_sets = (
        filter_without_pushdown(messages, "keys IS NOT NULL")
        .groupBy(to_date("msg_ts").alias("msg_day"), "keys")
        .agg(count("*").alias("affected"), F.min("msg_ts").alias("first_seen"))
    )
    # The null field is a sentinel that carries the daily total.
    key_diffs = array_except(expected, "keys"), array_except("keys", expected)
    field_counts = materialize(
        key_sets.withColumn("field", explode(concat(*key_diffs, array(lit(None)))))
        .groupBy("msg_day", "field")
        .agg(
            F.sum("affected").alias("affected"), F.min("first_seen").alias("first_seen")
        )
    )
    daily_totals = field_counts.filter("field IS NULL").selectExpr(
        "msg_day", "affected AS day_objects"
    )
    drift_type = when(array_contains(expected, col("field")), "missing").otherwise(
        "unexpected"
    )
    return lookup_join(
        field_counts.filter("field IS NOT NULL"), {"msg_day": daily_totals}
    ).select(
        "msg_day",
        "field",
        drift_type.alias("drift"),
        "affected",
        "day_objects",
        "first_seen",
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition for offset gaps, null keys and late messages."""
    return check_partition_health(read_table(spark, data_dir, "sale_messages"))


def check_partition_health(messages: DataFrame) -> DataFrame:
    """Return health metrics for each topic partition without reading message values.

    Lateness is how far a message's timestamp is behind the maximum timestamp at any lower offset.
    """
    messages = messages.selectExpr(
        "msg_partition", "msg_offset", "msg_ts", "msg_key IS NULL AS keyless"
    )
    with_latest_ts = look_back(
        messages, ["msg_partition"], ["msg_offset"], latest=max_before(col("msg_ts"))
    )
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    lateness = timestamp_diff("MILLISECOND", "msg_ts", "latest")
    return with_latest_ts.groupBy("msg_partition").agg(
        count("*").alias("messages"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - count("*")).alias("missing_offsets"),
        count_if("keyless").alias("null_keys"),
        count_if(col("msg_ts") < col("latest")).alias("late_messages"),
        greatest(F.max(lateness), lit(0)).alias("max_lateness_ms"),
    )
