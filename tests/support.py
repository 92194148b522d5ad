"""Test data builders and result comparison helpers. All people and companies are fictional."""

import csv
import io
import json
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tillstar.plain_sql import load_sql
from tillstar.schema import RECORD_FIELDS, to_ddl
from tillstar.session import STARTUP_SETTINGS
from tillstar.sources.tables import TABLE_COLUMNS

START = datetime(2025, 3, 9)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({p},{s})": pa.decimal128(p, s)
        for p, s in [(12, 2), (10, 2), (5, 2), (3, 1)]
    },
}


def local_session():
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.driver.extraJavaOptions", "-XX:ReservedCodeCacheSize=768m")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )


@contextmanager
def side_by_side(request, run):
    """Call `run(**params)` concurrently for each selected test that uses the requesting fixture.

    A single job on small data leaves most cores idle. Yields a function that takes a test's
    parameter values and blocks until its result is ready.
    """
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    futures = {frozenset(case.values()): pool.submit(run, **case) for case in cases}
    try:
        yield lambda *params: futures[frozenset(params)].result()
    finally:
        pool.shutdown(cancel_futures=True)


def record(without=(), **cells):
    """Build a valid sale record of strings, overriding `cells` and omitting keys in `without`."""
    type_defaults = {"bigint": "1", "int": "2", "date": "1/2/2025"}
    default_record = {
        name: (
            name.upper() if sql_type == "string" else type_defaults.get(sql_type, "3.5")
        )
        for name, sql_type in RECORD_FIELDS.items()
    }
    return {
        name: cell
        for name, cell in {**default_record, **cells}.items()
        if name not in without
    }


def message(offset, value, minute=None, partition=0, key=None):
    """Build a message from a record or raw text, timestamped `minute` minutes after `START`."""
    return {
        "msg_ts": START + timedelta(minutes=offset if minute is None else minute),
        "msg_partition": partition,
        "msg_offset": offset,
        "msg_key": key,
        "msg_value": json.dumps(value) if isinstance(value, dict) else value,
    }


def make_fact(sale_id, **values):
    id_columns = (
        "source_sale_id",
        "customer_id",
        "seller_id",
        "product_id",
        "store_id",
        "supplier_id",
    )
    defaults = {
        "sale_date": date(2025, 1, 2),
        "quantity": 2,
        "total_price": Decimal("3.50"),
    }
    return {"sale_id": sale_id, **dict.fromkeys(id_columns, 1), **defaults, **values}


def make_dimension_row(dimension, key, **values):
    """Build the dimension row that loading `record()` would produce, overridden by `values`."""
    type_defaults = {"int": 2, "date": date(2025, 1, 2)}
    row = {
        column: (
            dimension.fields[column].upper()
            if sql_type == "string"
            else type_defaults.get(sql_type, Decimal("3.5"))
        )
        for column, sql_type in dimension.attributes.items()
    }
    return {dimension.id: key, **row, **values}


def to_csv_text(rows, line_terminator="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(rows)
    return buffer.getvalue()


def to_export_csv(*records):
    return to_csv_text([list(records[0]), *[list(row.values()) for row in records]])


def make_arrow_table(columns, rows):
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_table_df(spark, name, rows):
    """Build a DataFrame from dictionaries, using the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_COLUMNS[name], rows), to_ddl(TABLE_COLUMNS[name])
    )


def make_df(spark, rows, **columns):
    """Build a DataFrame from tuples, with `columns` mapping column names to SQL types."""
    table = make_arrow_table(columns, (dict(zip(columns, row)) for row in rows))
    return spark.createDataFrame(table, to_ddl(columns))


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(TABLE_COLUMNS[name], rows), path)


def write_data_folder(folder, **tables):
    """Write all nine input tables as Parquet, using empty tables for any not provided."""
    for name in TABLE_COLUMNS:
        write_table(Path(folder) / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_duckdb_query(data_dir, sql):
    """Run SQL in DuckDB over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLE_COLUMNS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))


def collect_sorted_rows(result, *columns):
    """Collect the selected columns of a DataFrame or Arrow table as tuples, sorted nulls last."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*[table[name].to_pylist() for name in columns or table.column_names])
    return sorted(
        rows, key=lambda row: [_sort_key(v) for v in row if not isinstance(v, float)]
    )


def _sort_key(value):
    return value is None, repr(value) if isinstance(value, (list, dict)) else value


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_matches_sql(result, data_dir, package, query_name, ignored_columns=()):
    """Assert that the result has the same rows, columns and types as the reference SQL query."""
    expected = run_duckdb_query(data_dir, load_sql(package, query_name))
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        column for column in actual.column_names if column not in ignored_columns
    ]
    assert sorted(columns) == sorted(expected.column_names)
    for column in columns:
        if not pa.types.is_list(actual[column].type):
            assert actual[column].type == expected[column].type, column
    actual_rows = collect_sorted_rows(actual, *columns)
    expected_rows = collect_sorted_rows(expected, *columns)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(map(_approx_if_float, expected_row)), (
            columns,
            actual_row,
            expected_row,
        )
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )
