"""Pre-load data quality audits for CSV exports and archived rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    least,
    length,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillstar.functions.cells import as_text, as_type
from tillstar.functions.csv_syntax import count_cells
from tillstar.functions.text import sql_string_array
from tillstar.operators.frames import union_all
from tillstar.schema import DIMENSIONS, RECORD_FIELDS, Dimension
from tillstar.sources.exports import (
    EXPORT_PATTERN,
    CsvArchive,
    Exports,
    csv_records,
    glob_to_regex,
)
from tillstar.sources.tables import read_table


def audit_files(spark: SparkSession, exports: Exports) -> DataFrame:
    """Check each file's name against the export pattern and report malformed records and headers."""
    is_header = col("row_no") == 0
    file_stats = (
        csv_records(exports.read(spark))
        .select(
            "source_file",
            "row_no",
            (count_cells(col("record")) - size("field_names")).alias("surplus"),
            when(is_header, col("field_names")).alias("header"),
        )
        .unionByName(exports.names(spark), allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            count_if(~is_header).alias("records"),
            count_if(col("surplus") < 0).alias("short_records"),
            count_if(col("surplus") > 0).alias("long_records"),
            coalesce(F.max("header"), array()).alias("header"),
        )
    )
    expected = expr(sql_string_array(RECORD_FIELDS))
    return file_stats.select(
        col("source_file").alias("file_name"),
        col("source_file").rlike(glob_to_regex(EXPORT_PATTERN)).alias("is_export"),
        "records",
        "short_records",
        "long_records",
        sort_array(array_except(expected, "header")).alias("missing_columns"),
        sort_array(array_except("header", expected)).alias("extra_columns"),
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the name, header and field counts of every input file, including non-export files."""
    return audit_files(spark, CsvArchive.in_folder(data_dir, pattern="*"))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension keys with conflicting archived rows, where the result depends on load order."""
    return find_key_conflicts(read_table(spark, data_dir, "export_rows"))


def find_key_conflicts(rows: DataFrame) -> DataFrame:
    """Return one row per dimension and key that has more than one variant.

    A variant is the combination of a row's raw non-key values for that dimension. Variants are
    hashed with SHA-256 so that long descriptions do not increase the shuffle size.
    """
    return (
        union_all(_hash_variants(rows, dimension) for dimension in DIMENSIONS)
        .groupBy("dimension", "key_value")
        .agg(
            F.count("*").alias("records"),
            count_distinct("variant").alias("variants"),
            count_distinct("source_file").alias("files"),
        )
        .filter("variants > 1")
    )


def _hash_variants(rows: DataFrame, dimension: Dimension) -> DataFrame:
    key = f"CAST({as_type(dimension.key_field, RECORD_FIELDS[dimension.key_field])} AS string)"
    missing_key = "" if dimension.keyed_by_name else "0"
    attributes = [
        as_text(name)
        for name in dimension.fields.values()
        if name != dimension.key_field
    ]
    # Length-prefix each value so that ("ab", "c") and ("a", "bc") hash differently.
    hash_input = ", ".join(
        f"string(octet_length({attr})), {attr}" for attr in attributes
    )
    return rows.selectExpr(
        "source_file",
        f"'{dimension.name}' AS dimension",
        f"{key} AS key_value",
        f"sha2(concat_ws(':', {hash_input}), 256) AS variant",
    ).filter(col("key_value") != missing_key)


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 49 raw columns for missing values, padding, length and most frequent value."""
    return profile_columns(read_table(spark, data_dir, "export_rows"))


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one profile row per record field, using value counts from a single scan."""
    value_counts = (
        rows.unpivot([], list(RECORD_FIELDS), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("cells"))
    )
    names = sql_string_array(RECORD_FIELDS)
    all_columns = rows.sparkSession.sql(
        f"SELECT explode({names}) AS column_name, 0L AS cells"
    )
    value, count = col("value"), col("cells")
    is_padded = (value != "") & (least(value.substr(1, 1), value.substr(-1, 1)) <= " ")
    checks = {
        "null_cells": value.isNull(),
        "empty_cells": value == "",
        "padded_cells": is_padded,
    }
    most_frequent = F.min(when(value != "", struct((-count).alias("rarity"), value)))
    return (
        value_counts.unionByName(all_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *[
                F.sum(when(cond, count).otherwise(0)).alias(name)
                for name, cond in checks.items()
            ],
            F.count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            zeroifnull(-most_frequent["rarity"]).alias("top_count"),
        )
    )
