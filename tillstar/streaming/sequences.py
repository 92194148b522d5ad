"""Order-dependent streaming jobs whose results can be revised by late messages.

Results are stored as changelogs: each batch appends retractions with weight -1 and insertions
with weight +1, and the table consists of the rows with a nonzero net weight. A batch recomputes
only the affected keys, each from its earliest timestamp in the batch. Tables are sorted by key so
that scans can skip unaffected keys.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, expr, lit, struct

from tillstar.functions.measures import is_valid_id, money_sum, observed_count_if
from tillstar.operators.frames import conform_to_schema, filter_without_pushdown
from tillstar.operators.lookup import lookup_join
from tillstar.operators.ordered import look_back, previous
from tillstar.operators.records import extract_dimension_rows, extract_sales
from tillstar.schema import MESSAGE_ORDER, MONEY, PRODUCT, Columns
from tillstar.scratch import materialize_with_metrics
from tillstar.session import run_concurrently
from tillstar.sources.warehouse import Table, Warehouse
from tillstar.streaming.job import StreamJob


def make_changelog_table(name: str, columns: Columns) -> Table:
    def merge_changelog(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*columns)
            .agg(F.sum("weight").alias("weight"))
            .filter("weight != 0")
        )

    return Table(
        name,
        {**columns, "weight": "int"},
        merge=merge_changelog,
        sort_by=tuple(columns)[:2],
    )


def correct(
    warehouse: Warehouse, table: Table, withdrawn: DataFrame, added: DataFrame
) -> None:
    """Retract `withdrawn` and insert `added` in a changelog table, writing only the net changes."""
    retractions = conform_to_schema(
        withdrawn.withColumn("weight", lit(-1)), table.columns
    )
    insertions = conform_to_schema(added.withColumn("weight", lit(1)), table.columns)
    warehouse.append(table, table.merge(retractions.unionByName(insertions)))


def _materialize_with_min_time(
    rows: DataFrame, time_col: str
) -> tuple[DataFrame, Column]:
    """Materialize the rows and return them with their minimum timestamp as a literal."""
    rows, metrics = materialize_with_metrics(
        rows, earliest=F.min(time_col).cast("string")
    )
    return rows, lit(metrics["earliest"]).cast("timestamp_ntz")


_PRICE_TYPE = PRODUCT.columns["price"]
_PRICE_COLUMNS = {"product_id": "bigint", **MESSAGE_ORDER, "new_price": _PRICE_TYPE}


def _get_latest_prices(rows: DataFrame) -> DataFrame:
    latest = F.max(struct(*MESSAGE_ORDER, "new_price")).alias("latest")
    return rows.groupBy("product_id").agg(latest).select("product_id", "latest.*")


PRICE_HISTORY = Table("prices_seen", _PRICE_COLUMNS, sort_by=("product_id", "msg_ts"))
LATEST_PRICES = Table(
    "latest_prices", _PRICE_COLUMNS, _get_latest_prices, sort_by=("product_id",)
)
PRICE_CHANGES = make_changelog_table(
    "price_steps", {**PRICE_HISTORY.columns, "old_price": _PRICE_TYPE}
)
"""All price changes per product, including the initial price with a null `old_price`."""


class PriceChanges(StreamJob):
    """Tracks each product's price changes in message order, correcting them for late data.

    In-order messages require only the product's latest price. Its price history is read only
    when a message arrives late.
    """

    tables = (PRICE_HISTORY, LATEST_PRICES, PRICE_CHANGES)

    def apply(self, warehouse: Warehouse, batch: DataFrame) -> dict[str, int]:
        product_updates = extract_dimension_rows(batch, PRODUCT)
        new_prices = product_updates.selectExpr(
            "product_id", *MESSAGE_ORDER, "price AS new_price"
        )
        new_prices, min_ts = _materialize_with_min_time(new_prices, "msg_ts")
        start_times = new_prices.groupBy("product_id").agg(
            F.min("msg_ts").alias("since")
        )
        latest_prices = warehouse.read(
            LATEST_PRICES, matching=start_times.select("product_id")
        )
        needs_recompute = col("msg_ts") >= col("since")
        stored_prices = latest_prices.join(start_times, "product_id")
        stored_prices, metrics = materialize_with_metrics(
            stored_prices, reopened=observed_count_if(needs_recompute)
        )
        late_products = stored_prices.filter(needs_recompute).select(
            "product_id", "since"
        )

        def read_history(table: Table) -> DataFrame:
            df = warehouse.read(table, matching=late_products.select("product_id"))
            return lookup_join(df, {"product_id": late_products}, "inner")

        stored_changes = read_history(PRICE_CHANGES)
        # Use the last price before the batch as a baseline instead of replaying earlier records.
        in_order_prices = stored_prices.filter(~needs_recompute).drop("since")
        baseline_prices = _get_latest_prices(
            stored_changes.filter(~needs_recompute)
        ).unionByName(in_order_prices)
        recent_history = read_history(PRICE_HISTORY).filter(col("msg_ts") >= min_ts)
        affected_history = recent_history.filter(needs_recompute).drop("since")
        prices_to_replay = affected_history.unionByName(new_prices).withColumn(
            "is_open", lit(True)
        )
        recomputed_changes = look_back(
            prices_to_replay.unionByName(baseline_prices, allowMissingColumns=True),
            ["product_id"],
            list(MESSAGE_ORDER),
            old_price=previous(col("new_price")),
        ).filter("is_open AND old_price IS DISTINCT FROM new_price")
        writes = [
            partial(warehouse.append, PRICE_HISTORY, new_prices),
            partial(warehouse.append, LATEST_PRICES, _get_latest_prices(new_prices)),
            partial(
                correct,
                warehouse,
                PRICE_CHANGES,
                stored_changes.filter(needs_recompute),
                recomputed_changes,
            ),
        ]
        run_concurrently(warehouse.spark, writes)
        return metrics

    def result(self, warehouse: Warehouse) -> DataFrame:
        changes = warehouse.read(PRICE_CHANGES).filter("old_price IS NOT NULL")
        return changes.select(
            "msg_partition",
            "msg_offset",
            "msg_ts",
            "product_id",
            "old_price",
            "new_price",
        )


def stream_price_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Capture the price changes that the last-write-wins product upsert would overwrite."""
    return PriceChanges().run_on_messages(spark, data_dir, target)


_SESSION_GAP_MINUTES = 30
_SESSION_GAP_INTERVAL = f"INTERVAL {_SESSION_GAP_MINUTES} MINUTES"
_SESSION_KEY = ["customer_id", "session_start"]
_SESSION_COLUMNS = [*_SESSION_KEY, "session_end", "sales", "revenue"]

SESSIONS = make_changelog_table(
    "customer_sessions",
    {
        "customer_id": "bigint",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "sales": "bigint",
        "products": "bigint",
        "revenue": MONEY,
    },
)
SESSION_PRODUCTS = Table(
    "session_products",
    {"customer_id": "bigint", "slot": "bigint", "product_id": "bigint"},
    sort_by=("customer_id", "slot"),
)
"""A purchase time slot for each product in a session. Sessions only grow or merge, so each row
remains valid for whichever session contains its slot."""


class CustomerSessions(StreamJob):
    """Sessionizes each customer's sales with a maximum inactivity gap of 30 minutes.

    Time is bucketed into slots of that length. A customer's sales in one slot always share a
    session, so they are pre-aggregated. Sessions are then built from at most 48 rows per customer
    per day, even for a continuously active walk-in account.
    """

    tables = (SESSIONS, SESSION_PRODUCTS)

    def apply(self, warehouse: Warehouse, batch: DataFrame) -> dict[str, int]:
        sales = filter_without_pushdown(
            extract_sales(batch, "msg_ts"), is_valid_id("customer_id")
        )
        purchases = sales.selectExpr(
            "customer_id",
            "product_id",
            f"{_time_slot_sql('msg_ts')} AS slot",
            "msg_ts AS session_start",
            "msg_ts AS session_end",
            "1 AS sales",
            "total_price AS revenue",
        )
        purchases, min_ts = _materialize_with_min_time(purchases, "session_start")
        time_bounds = purchases.groupBy("customer_id").agg(
            expr(f"min(session_start) - {_SESSION_GAP_INTERVAL} AS since"),
            expr(f"max(session_end) + {_SESSION_GAP_INTERVAL} AS until"),
        )
        customer_ids = time_bounds.select("customer_id")
        affected_sessions, metrics = materialize_with_metrics(
            warehouse.read(SESSIONS, matching=customer_ids)
            .filter(col("session_end") >= min_ts - expr(_SESSION_GAP_INTERVAL))
            .join(time_bounds, "customer_id")
            .filter("session_end >= since AND session_start <= until"),
            reopened=count("*"),
        )
        intervals = _aggregate_sessions(purchases, "slot").unionByName(
            affected_sessions.select(*_SESSION_COLUMNS)
        )
        sessions, session_metrics = materialize_with_metrics(
            _merge_sessions(intervals),
            first_slot=F.min(expr(_time_slot_sql("session_start"))),
        )

        session_slots = sessions.selectExpr(
            *_SESSION_KEY,
            f"explode(sequence({_time_slot_sql('session_start')}, {_time_slot_sql('session_end')})) AS slot",
        )
        stored_products = warehouse.read(SESSION_PRODUCTS, matching=customer_ids)
        stored_products = stored_products.filter(
            col("slot") >= session_metrics["first_slot"]
        )
        product_slots = (
            purchases.filter("product_id != 0")
            .selectExpr(*SESSION_PRODUCTS.columns, "true AS is_new")
            .distinct()
            .unionByName(stored_products.withColumn("is_new", lit(False)))
        )
        products = (
            lookup_join(
                product_slots, {("customer_id", "slot"): session_slots}, "inner"
            )
            .groupBy(*_SESSION_KEY, "product_id")
            .agg(F.min("slot").alias("slot"), every("is_new").alias("is_new"))
        )
        product_counts = products.groupBy(*_SESSION_KEY).agg(
            count("*").alias("products")
        )
        updated_sessions = sessions.join(product_counts, _SESSION_KEY, "left").fillna(
            {"products": 0}
        )
        writes = [
            partial(warehouse.append, SESSION_PRODUCTS, products.filter("is_new")),
            partial(correct, warehouse, SESSIONS, affected_sessions, updated_sessions),
        ]
        run_concurrently(warehouse.spark, writes)
        return metrics

    def result(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(SESSIONS).drop("weight")


def _time_slot_sql(time_col: str) -> str:
    return f"timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01', {time_col}) div {_SESSION_GAP_MINUTES}"


def _aggregate_sessions(intervals: DataFrame, group_col: str) -> DataFrame:
    """Aggregate intervals into one row per customer and `group_col` value."""
    return (
        intervals.groupBy("customer_id", group_col)
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("sales").alias("sales"),
            money_sum("revenue").alias("revenue"),
        )
        .drop(group_col)
    )


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each customer's intervals that overlap or are separated by at most the session gap."""
    window = Window.partitionBy("customer_id").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "opens", col("session_start") > max_prior_end + expr(_SESSION_GAP_INTERVAL)
    )
    return _aggregate_sessions(
        flagged.withColumn("visit", count_if("opens").over(window)), "visit"
    )


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Group streamed sale lines into customer sessions, since the records have no order number."""
    return CustomerSessions().run_on_messages(spark, data_dir, target)
