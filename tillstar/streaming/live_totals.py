"""Streaming aggregations that accept arbitrarily late messages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, struct, window

from tillstar.functions.measures import TOTALS, merged_totals, money_sum, sale_totals
from tillstar.operators.frames import stack_cases
from tillstar.operators.ordered import look_back, rows_before
from tillstar.operators.records import (
    CONSTRAINED_TABLES,
    is_quarantined,
    is_written,
    parse_typed_records,
    extract_sales,
)
from tillstar.schema import CUSTOMER, FACT_TABLE, MESSAGE_ORDER, MONEY, to_ddl
from tillstar.scratch import materialize
from tillstar.session import run_concurrently
from tillstar.sources.tables import read_tables
from tillstar.sources.warehouse import Table, Warehouse
from tillstar.streaming.job import StreamJob

HOURLY_STORE_REVENUE = Table(
    "hourly_store_revenue",
    {"hour_start": "timestamp_ntz", "store_name": "string", **TOTALS},
    merge=lambda rows: rows.groupBy("hour_start", "store_name").agg(*merged_totals()),
)


class HourlyStoreRevenue(StreamJob):
    """Maintains sales totals per store in one-hour tumbling windows.

    The (hour, store) key space is unbounded and windows never close, so totals are not held in
    Spark state. Each batch appends partial aggregates, which the table merges on read.
    """

    tables = (HOURLY_STORE_REVENUE,)

    def apply(self, warehouse: Warehouse, batch: DataFrame) -> None:
        sales = extract_sales(batch, "msg_ts", "store_name")
        hourly_totals = sales.groupBy(window("msg_ts", "1 hour"), "store_name").agg(
            *sale_totals()
        )
        warehouse.append(
            HOURLY_STORE_REVENUE,
            hourly_totals.selectExpr("window.start AS hour_start", "*"),
        )

    def result(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(HOURLY_STORE_REVENUE)


def stream_hourly_store_revenue(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Aggregate streamed sales by message timestamp hour and store name."""
    return HourlyStoreRevenue().run_on_messages(spark, data_dir, target)


_REJECT_COUNTS = ("messages", "dropped", "quarantined")


def _get_latest_rates(rows: DataFrame) -> DataFrame:
    """Return the latest row per window, ordering by message count since it only increases."""
    latest = F.max(struct(*_REJECT_COUNTS, "reject_rate")).alias("latest")
    return rows.groupBy("window_start").agg(latest).select("window_start", "latest.*")


REJECT_RATES = Table(
    "reject_rates",
    {
        "window_start": "timestamp_ntz",
        **dict.fromkeys(_REJECT_COUNTS, "bigint"),
        "reject_rate": "double",
    },
    merge=_get_latest_rates,
)


class RejectRates(StreamJob):
    """Maintains the reject rate per one-hour sliding window. State grows by 96 rows a day."""

    tables = (REJECT_RATES,)
    output_mode = "update"

    def transform(self, stream: DataFrame) -> DataFrame:
        quarantine_condition = is_quarantined(*CONSTRAINED_TABLES)
        return (
            parse_typed_records(stream, CONSTRAINED_TABLES)
            .selectExpr(
                "msg_ts",
                "NOT accepted AS dropped",
                f"{quarantine_condition} AS quarantined",
            )
            .groupBy(window("msg_ts", "1 hour", "15 minutes"))
            .agg(
                count("*").alias("messages"),
                count_if("dropped").alias("dropped"),
                count_if("quarantined").alias("quarantined"),
            )
            .selectExpr(
                "window.start AS window_start",
                *_REJECT_COUNTS,
                "(dropped + quarantined) / messages AS reject_rate",
            )
        )

    def apply(self, warehouse: Warehouse, batch: DataFrame) -> None:
        warehouse.append(REJECT_RATES, batch)

    def result(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(REJECT_RATES)


def stream_reject_rates(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report dropped and quarantined messages in one-hour windows sliding every 15 minutes."""
    return RejectRates().run_on_messages(spark, data_dir, target)


_MESSAGE_ORDER_TYPE = f"struct<{to_ddl(MESSAGE_ORDER)}>"


def _merge_accounts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(
        F.max("home").alias("home"),
        F.sum("sales").alias("sales"),
        money_sum("revenue").alias("revenue"),
    )


CUSTOMER_ACCOUNTS = Table(
    "customer_accounts",
    {
        "customer_id": "bigint",
        "home": f"struct<seen {_MESSAGE_ORDER_TYPE}, country string>",
        "sales": "bigint",
        "revenue": MONEY,
    },
    merge=_merge_accounts,
    sort_by=("customer_id",),
)
"""Totals per customer id.

`home` is null for unknown customers. `home.seen` is null if the country comes from the stored
dimension rather than a message.
"""

COUNTRY_REVENUE = Table(
    "country_revenue",
    {"place": "int", "country": "string", "sales": "bigint", "revenue": MONEY},
)


class CountryRevenue(StreamJob):
    """Maintains revenue by customer country, bootstrapped from the star schema in `star_dir`.

    Each batch subtracts the affected customers' totals from their previous countries and adds
    them, along with new sales, to their current countries. The fact table is never rescanned.
    """

    tables = (CUSTOMER_ACCOUNTS, COUNTRY_REVENUE)

    def __init__(self, star_dir: str):
        self.star_dir = star_dir

    def prepare(self, warehouse: Warehouse) -> None:
        facts, customers = read_tables(
            warehouse.spark, self.star_dir, "fact_sales", "dim_customer"
        )
        customer_countries = customers.selectExpr(
            "customer_id",
            f"struct(CAST(NULL AS {_MESSAGE_ORDER_TYPE}) AS seen, country) AS home",
        )
        totals = (
            facts.filter("customer_id IS NOT NULL")
            .groupBy("customer_id")
            .agg(*sale_totals())
        )
        warehouse.replace(
            CUSTOMER_ACCOUNTS, totals.join(customer_countries, "customer_id", "full")
        )
        known_accounts = warehouse.read(CUSTOMER_ACCOUNTS).filter("home IS NOT NULL")
        self._write_report(
            warehouse, known_accounts.select("home.country", "sales", "revenue")
        )

    def apply(self, warehouse: Warehouse, batch: DataFrame) -> None:
        updates = materialize(_merge_accounts(_build_account_updates(batch)))
        existing_accounts = warehouse.read(
            CUSTOMER_ACCOUNTS, matching=updates.select("customer_id")
        )
        existing_totals = warehouse.read(COUNTRY_REVENUE).drop("place")
        partial_totals = _compute_country_deltas(
            existing_accounts, updates
        ).unionByName(existing_totals)
        writes = [
            partial(warehouse.append, CUSTOMER_ACCOUNTS, updates),
            partial(self._write_report, warehouse, partial_totals),
        ]
        run_concurrently(warehouse.spark, writes)

    def result(self, warehouse: Warehouse) -> DataFrame:
        return warehouse.read(COUNTRY_REVENUE)

    @staticmethod
    def _write_report(warehouse: Warehouse, partial_totals: DataFrame) -> None:
        country_totals = (
            partial_totals.groupBy("country")
            .agg(F.sum("sales").alias("sales"), money_sum("revenue").alias("revenue"))
            .filter("sales > 0")
            .selectExpr("*", "-revenue AS lower", "country IS NULL AS unnamed")
        )
        ranked = look_back(
            country_totals, [], ["lower", "unnamed", "country"], ahead=rows_before()
        )
        warehouse.replace(COUNTRY_REVENUE, ranked.withColumn("place", col("ahead") + 1))


def _build_account_updates(messages: DataFrame) -> DataFrame:
    """Build one account update per message, with a country, a sale, both or neither."""
    is_sale = is_written(FACT_TABLE)
    home_expr = f"struct(struct({', '.join(MESSAGE_ORDER)}) AS seen, customer_country AS country)"
    return parse_typed_records(messages, [CUSTOMER.table, FACT_TABLE]).selectExpr(
        "sale_customer_id AS customer_id",
        f"if({is_written(CUSTOMER.table)}, {home_expr}, NULL) AS home",
        f"int({is_sale}) AS sales",
        f"if({is_sale}, sale_total_price, NULL) AS revenue",
    )


def _compute_country_deltas(accounts: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the `sales` and `revenue` deltas that account updates produce for each `country`."""

    def build_delta(home_col: Column, alias: str, sign: int) -> dict[str, Column]:
        totals = {name: sign * col(f"{alias}.{name}") for name in ("sales", "revenue")}
        return {"home": home_col, **totals}

    latest_home = greatest("old.home", "new.home")
    deltas = {
        "moved_out": build_delta(col("old.home"), "old", -1),
        "moved_in": build_delta(latest_home, "old", 1),
        "sold": build_delta(latest_home, "new", 1),
    }
    return (
        updates.alias("new")
        .join(accounts.alias("old"), "customer_id", "left")
        .select(stack_cases("entry", deltas))
        .filter("home IS NOT NULL")
        .select("home.country", "sales", "revenue")
    )


def stream_revenue_by_country(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rank all countries by stored and streamed revenue, using each customer's latest country."""
    return CountryRevenue(data_dir).run_on_messages(spark, data_dir, target)
