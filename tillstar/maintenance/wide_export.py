"""Denormalise the star schema into wide sale records and export them as reloadable CSV."""

from __future__ import annotations

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, concat_ws, octet_length, zeroifnull

from tillstar.functions.cells import as_cell, as_text
from tillstar.operators.lookup import (
    get_broadcast_threshold,
    is_broadcastable,
    lookup_join,
)
from tillstar.schema import DIMENSIONS, FACT_TABLE, RECORD_FIELDS, SALE_FIELDS, to_ddl
from tillstar.scratch import create_scratch_folder
from tillstar.sources import files
from tillstar.sources.exports import WIDE_EXPORT_PATTERN
from tillstar.sources.tables import read_star

# Spark's defaults would trim values and escape quotes with a backslash.
_CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Every record repeats the attributes of five dimensions, so even the fastest level compresses well.
_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Multiline CSV is not splittable in Spark, so limit each file to what one task can handle.
_RECORDS_PER_FILE = 100_000
# Wide fact rows are expensive to shuffle, so broadcast any dimension whose uncompressed text size
# is within this multiple of the session's broadcast threshold.
_BROADCAST_FACTOR = 6
_SPOT_CHECK_FIELDS = (
    "id",
    "sale_date",
    "sale_quantity",
    "sale_total_price",
    "sale_customer_id",
    "customer_last_name",
    "customer_country",
    "seller_email",
    "product_name",
    "product_price",
    "product_description",
    "product_expiry_date",
    "store_name",
    "supplier_name",
)


def build_wide_records(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return `sale_id` and the 49 string fields per fact, with nulls for unmatched dimensions.

    Dimension attributes are formatted before the join: once per dimension row, not once per fact.
    """
    formatted_dims = {
        d.id: star[d.table].selectExpr(
            d.id,
            *[f"{as_cell(c, t)} AS {d.fields[c]}" for c, t in d.attributes.items()],
        )
        for d in DIMENSIONS
    }
    fact_exprs = {
        name: as_cell(column, RECORD_FIELDS[name])
        for column, name in SALE_FIELDS.items()
    }
    field_exprs = [f"{fact_exprs.get(name, name)} AS {name}" for name in RECORD_FIELDS]
    return _join_dimensions(star[FACT_TABLE], formatted_dims).selectExpr(
        "sale_id", *field_exprs
    )


def write_wide_csv(star: Mapping[str, DataFrame], export_dir: str) -> None:
    """Write wide records to a new directory as gzipped CSV with headers, named for the loader."""
    spark = star[FACT_TABLE].sparkSession
    writer = build_wide_records(star).write.option(
        "maxRecordsPerFile", _RECORDS_PER_FILE
    )
    writer.options(**_COMPRESSION).csv(export_dir, **_CSV_DIALECT)
    part_files = [
        name for name in files.list_names(spark, export_dir) if name.endswith(".csv.gz")
    ]
    for part_number, part_file in enumerate(part_files, 1):
        name = WIDE_EXPORT_PATTERN.replace("*", f"{part_number:08d}")
        files.rename(
            spark,
            posixpath.join(export_dir, part_file),
            posixpath.join(export_dir, name),
        )


def read_wide_csv(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export. Values match `build_wide_records`, except that nulls become empty strings."""
    schema = to_ddl({"sale_id": "bigint", **dict.fromkeys(RECORD_FIELDS, "string")})
    records = spark.read.csv(
        export_dir, schema, multiLine=True, lineSep="\n", **_CSV_DIALECT
    )
    return records.selectExpr(
        "sale_id", *[f"{as_text(name)} AS {name}" for name in RECORD_FIELDS]
    )


def export_wide_sales(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the star schema as CSV and read back spot-check columns covering each table."""
    export_dir = target or f"{create_scratch_folder(spark, 'export')}/csv"
    write_wide_csv(read_star(spark, data_dir), export_dir)
    return read_wide_csv(spark, export_dir).select("sale_id", *_SPOT_CHECK_FIELDS)


def _join_dimensions(
    facts: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Shuffle-join the large dimensions, narrowest first, then broadcast-join the rest.

    Join order matters because each shuffle includes the columns added by all earlier joins.
    """
    max_broadcast_bytes = _BROADCAST_FACTOR * get_broadcast_threshold(
        facts.sparkSession
    )
    sizes = {
        key: _measure_text_bytes(table)
        for key, table in dimensions.items()
        if not is_broadcastable(table)
    }
    shuffle_keys = sorted(
        (k for k in sizes if sizes[k].total > max_broadcast_bytes),
        key=lambda k: sizes[k].per_row,
    )
    joined = lookup_join(facts, {key: dimensions[key] for key in shuffle_keys})
    for key, table in dimensions.items():
        if key not in shuffle_keys:
            joined = joined.join(broadcast(table), key, "left")
    return joined


def _measure_text_bytes(df: DataFrame) -> Row:
    row_bytes = octet_length(concat_ws(",", *df.columns))
    total_bytes = zeroifnull(F.sum(row_bytes))
    avg_row_bytes = zeroifnull(avg(row_bytes))
    return df.agg(total_bytes.alias("total"), avg_row_bytes.alias("per_row")).first()
