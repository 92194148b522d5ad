"""Publish CSV exports to a topic."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, struct, when, zeroifnull

from tillstar.functions.measures import observed_count_if
from tillstar.operators.envelope import encode_messages
from tillstar.operators.frames import filter_without_pushdown, repartition_by_keys
from tillstar.operators.lookup import is_broadcastable, lookup_join
from tillstar.operators.ordered import look_back, rows_before, sum_before
from tillstar.schema import FILE_ORDER, MESSAGE_ORDER, SENT_AT_KEY, SOURCE_FILE_KEY
from tillstar.scratch import materialize, create_scratch_folder
from tillstar.session import run_concurrently
from tillstar.sources.exports import CsvArchive, Exports, csv_records
from tillstar.sources.topics import FolderTopic, Topic

log = logging.getLogger(__name__)


class PublishResult(NamedTuple):
    messages: DataFrame
    files: int
    sent: int
    skipped: int


def publish(
    spark: SparkSession, exports: Exports, topic: Topic, unsent: str | None = None
) -> PublishResult:
    """Send every record of the exports to the topic as a keyed JSON message, in file order.

    Send timestamps increase by one microsecond per record in file order. These timestamps define
    the message order, so tasks can send in parallel without a sort.

    Records that exceed the topic's size limit are skipped and appended to the Parquet table at
    `unsent`. A folder topic provides a default path; Kafka requires an explicit one.
    """
    if not (unsent := unsent or topic.unsent_path):
        raise ValueError("name a folder for the records that cannot be sent")
    steps = [
        lambda: exports.count(spark),
        lambda: materialize(csv_records(exports.read(spark))),
    ]
    file_count, records = run_concurrently(spark, steps)
    log.info("Found %d CSV exports in %s", file_count, exports.path)
    row_counts = records.groupBy("source_file").agg(F.max("row_no").alias("length"))
    prefix_sum = sum_before(col("length"))
    file_offsets = materialize(
        look_back(row_counts, [], ["source_file"], earlier=prefix_sum)
    )
    if is_broadcastable(records):
        # Records are highly compressible, so even a small table can benefit from more partitions.
        records = repartition_by_keys(records, "source_file")
    position = col("earlier") + col("row_no") - 1
    messages = encode_messages(
        lookup_join(records, {"source_file": file_offsets}).withColumns(
            {"position": position, "sent_micros": position + topic.next_micros(spark)}
        ),
        "position",
    )

    size = octet_length("msg_value") + zeroifnull(octet_length("msg_key"))
    size_ok = size <= topic.max_message_bytes if topic.max_message_bytes else lit(True)
    metrics = Observation()
    first_skipped = F.min(when(~size_ok, struct(*FILE_ORDER)))
    counts = observed_count_if(size_ok).alias("sent"), observed_count_if(
        ~size_ok
    ).alias("skipped")
    first_skipped_cols = [first_skipped[name].alias(name) for name in FILE_ORDER]
    topic.send(messages.observe(metrics, *counts, *first_skipped_cols).filter(size_ok))
    sent = metrics.get["sent"]
    skipped = metrics.get["skipped"]
    if skipped:
        oversized_df = filter_without_pushdown(messages, ~size_ok)
        oversized_df = oversized_df.select(
            *FILE_ORDER, size.alias("bytes"), "msg_key", "msg_value"
        )
        oversized_df.write.mode("append").parquet(unsent)
        first_location = "{source_file} record {row_no}".format(**metrics.get)
        log.error(
            "%d records, from %s on, are too large; see %s",
            skipped,
            first_location,
            unsent,
        )
        messages = filter_without_pushdown(messages, size_ok)
    log.info("Sent %d messages and skipped %d", sent, skipped)
    return PublishResult(
        messages.drop("position", "sent_micros"), file_count, sent, skipped
    )


def publish_csv_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the archived CSV exports to a topic folder and return the messages.

    Keys that default to the send timestamp are returned as null.
    """
    topic = FolderTopic(target or create_scratch_folder(spark, "topic"))
    messages = publish(spark, CsvArchive.in_folder(data_dir), topic).messages
    return messages.withColumn("msg_key", when(~col("clock_key"), col("msg_key")))


def publish_in_file_order(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the archived CSV exports, read the topic back and number the messages in order."""
    topic = FolderTopic(target or create_scratch_folder(spark, "topic"))
    publish(spark, CsvArchive.in_folder(data_dir), topic)
    schema = f"{SOURCE_FILE_KEY} string, id string, sale_total_price string, {SENT_AT_KEY} double"
    aliases = "source_file, id, sale_total_price, sent_at"
    payload_expr = f"inline(array(from_json(msg_value, '{schema}'))) AS ({aliases})"
    messages = materialize(
        topic.read(spark).selectExpr(payload_expr, "msg_key", *MESSAGE_ORDER)
    )
    numbered_df = look_back(messages, [], list(MESSAGE_ORDER), earlier=rows_before())
    return numbered_df.selectExpr("earlier + 1 AS send_no", *messages.columns)
