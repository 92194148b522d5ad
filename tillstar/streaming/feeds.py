"""Streaming jobs for deduplication, enrichment, product dimension upserts and CSV ingestion."""

from __future__ import annotations

import posixpath
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, sha2, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.lookup import lookup_join
from tillstar.operators.parsing import parse_csv_records
from tillstar.operators.records import (
    parse_typed_records,
    extract_sales,
    select_valid_sales,
)
from tillstar.operators.upsert import (
    fold,
    get_ids_by_name,
    to_dimension_rows,
    tracked_columns,
)
from tillstar.plans.staging import stage_records
from tillstar.schema import (
    FACT_TABLE,
    FILE_ORDER,
    MESSAGE_ID,
    MONEY,
    NAME_FIELDS,
    PRODUCT,
    STORE,
    to_ddl,
)
from tillstar.scratch import materialize, create_scratch_folder
from tillstar.session import ROCKSDB_STATE_SETTINGS, run_concurrently, with_settings
from tillstar.sources.exports import CsvArchive, csv_records
from tillstar.sources.tables import DEAD_LETTERS, FILE_SALES, QUARANTINE, read_tables
from tillstar.sources.topics import FolderTopic
from tillstar.sources.warehouse import Table, Warehouse
from tillstar.streaming.job import StreamJob, launch


class CsvFolderLoad(StreamJob):
    """Appends valid sales from each incoming CSV export and saves the rejected records."""

    tables = (FILE_SALES, DEAD_LETTERS, QUARANTINE)

    def apply(self, warehouse: Warehouse, batch: DataFrame) -> dict[str, int]:
        staged = stage_records(parse_csv_records(csv_records(batch)), [FACT_TABLE])
        sales = select_valid_sales(staged.records, *FILE_ORDER, *NAME_FIELDS)
        writes = [
            partial(warehouse.append, FILE_SALES, sales),
            partial(staged.save_dropped, warehouse),
            partial(staged.save_quarantined, warehouse),
        ]
        run_concurrently(warehouse.spark, writes)
        return vars(staged.counts)

    def result(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(FILE_SALES)


def stream_csv_folder(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load sales from each archived CSV export exactly once, using a file stream."""
    job = CsvFolderLoad()
    return job.result(
        job.drain(CsvArchive.in_folder(data_dir).read_stream(spark), target)
    )


LIVE_PRODUCTS = Table(
    "live_products",
    {**tracked_columns(PRODUCT), "records": "bigint"},
    merge=lambda rows: fold(rows, PRODUCT, "records"),
)


class ProductDimension(StreamJob):
    """Maintains each product's first and last values, handling arbitrarily late messages."""

    tables = (LIVE_PRODUCTS,)

    def apply(self, warehouse: Warehouse, batch: DataFrame) -> None:
        records = parse_typed_records(batch, [PRODUCT.table])
        updates = to_dimension_rows(records, PRODUCT).withColumn("records", lit(1))
        warehouse.append(LIVE_PRODUCTS, LIVE_PRODUCTS.merge(updates))

    def result(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(LIVE_PRODUCTS).select(*PRODUCT.columns, "records")


def stream_product_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the product dimension from the message stream, counting each product's records."""
    return ProductDimension().run_on_messages(spark, data_dir, target)


ENRICHED_SALES = Table(
    "enriched_sales",
    {
        **MESSAGE_ID,
        "customer_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "total_price": "decimal(12,2)",
        "known_customer": "boolean",
        "customer_country": "string",
        "category": "string",
        "list_price": "decimal(10,2)",
        "store_id": "bigint",
        "discount": MONEY,
    },
)


class EnrichedSales(StreamJob):
    """Appends valid sales enriched with the dimensions in `star_dir` as of processing time."""

    tables = (ENRICHED_SALES,)

    def __init__(self, star_dir: str):
        self.star_dir = star_dir

    def apply(self, warehouse: Warehouse, batch: DataFrame) -> None:
        customers, products, stores = read_tables(
            warehouse.spark, self.star_dir, "dim_customer", "dim_product", "dim_store"
        )
        sales = extract_sales(batch, *MESSAGE_ID, "store_name")
        lookups = {
            "customer_id": customers.selectExpr(
                "customer_id", "true AS is_known", "country AS customer_country"
            ),
            "product_id": products.selectExpr(
                "product_id", "category", "price AS list_price"
            ),
            "store_name": get_ids_by_name(stores, STORE),
        }
        enriched = lookup_join(materialize(sales), lookups).selectExpr(
            "*",
            "is_known IS TRUE AS known_customer",
            "quantity * list_price - total_price AS discount",
        )
        warehouse.append(ENRICHED_SALES, enriched)

    def result(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(ENRICHED_SALES)


def stream_enrich_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Enrich streamed sales with customer, product and store attributes, and compute discounts."""
    return EnrichedSales(data_dir).run_on_messages(spark, data_dir, target)


_DEDUP_BUCKETS = 1024


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by key and value, adding `value_sha256` and dropping null values.

    State holds only the key and hash, and never expires because a duplicate may arrive at any
    time. Streaming deduplication has no map-side step, so duplicates are first dropped within
    salted buckets. This prevents a heavily duplicated message from skewing a single task.
    """
    dedup_keys = ["msg_key", "value_sha256"]
    hashed = messages.filter("msg_value IS NOT NULL").withColumns(
        {
            "value_sha256": sha2("msg_value", 256),
            "lane": pmod(xxhash64(*MESSAGE_ID), lit(_DEDUP_BUCKETS)),
        }
    )
    return (
        hashed.dropDuplicates([*dedup_keys, "lane"])
        .drop("lane")
        .dropDuplicates(dedup_keys)
    )


def forward_deduplicated_messages(
    messages: DataFrame,
    target: str,
    checkpoint_dir: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start writing the deduplicated stream to `target`, which is itself a topic folder."""
    writer = (
        deduplicate_messages(messages)
        .writeStream.format("parquet")
        .option("path", target)
    )
    with with_settings(messages.sparkSession, ROCKSDB_STATE_SETTINGS):
        return launch(
            writer, checkpoint_dir or posixpath.join(target, "_progress"), interval
        )


def stream_dedupe_messages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Remove duplicates caused by producer retries and return the remaining messages."""
    target = target or create_scratch_folder(spark, "topic")
    messages = FolderTopic.in_folder(data_dir).read_stream(spark)
    forward_deduplicated_messages(messages, target).awaitTermination()
    output_columns = {"msg_key": "string", "value_sha256": "string", **MESSAGE_ID}
    return spark.read.schema(to_ddl(output_columns)).parquet(target)
