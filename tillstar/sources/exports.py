"""CSV export sources: a drop folder, or a Parquet archive of (file_name, content) rows.

Both sources yield text chunks, which `csv_records` splits into numbered records. A chunk is
a whole file, or a single line of a file that is too large for one task.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    get,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from tillstar.functions.csv_syntax import ends_inside_quotes, split_cells, split_records
from tillstar.operators.frames import union_all
from tillstar.operators.lookup import lookup_join
from tillstar.schema import RAW_COLUMNS, to_ddl
from tillstar.scratch import materialize
from tillstar.sources.tables import (
    get_batch_limit_options,
    read_parquet_stream,
    table_path,
)

EXPORT_PATTERN = "MOCK_DATA*.csv"
"""Case-sensitive glob for the export files delivered by the shops."""
WIDE_EXPORT_PATTERN = "MOCK_DATA_wide_*.csv.gz"
"""Glob for compressed exports of the star schema, also accepted as input in a drop folder."""

_LARGE_ARCHIVED_BYTES = 4 * 2**20
_RECORDS_PER_RUN = 1000


@dataclass(frozen=True)
class CsvFolder:
    """A folder of UTF-8 CSV files. Only files matching `pattern` are read."""

    path: str
    pattern: str = EXPORT_PATTERN
    batch_files: int | None = None
    whole_file_bytes: int = 64 * 2**20

    def count(self, spark: SparkSession) -> int:
        return len(self._listed(spark))

    def names(self, spark: SparkSession) -> DataFrame:
        """Return one row per file. Uses Spark's file listing because scans skip empty files."""
        file_names = [
            (unquote(posixpath.basename(path)),) for path in self._listed(spark)
        ]
        return spark.createDataFrame(file_names, "source_file string")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._pieces(lambda: spark.read)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return self._pieces(
            lambda: spark.readStream.options(
                **get_batch_limit_options(self.batch_files)
            )
        )

    @property
    def _glob(self) -> str:
        is_default = self.pattern == EXPORT_PATTERN
        return (
            f"{{{EXPORT_PATTERN},{WIDE_EXPORT_PATTERN}}}"
            if is_default
            else self.pattern
        )

    def _listed(self, spark: SparkSession) -> list[str]:
        return spark.read.text(self.path, pathGlobFilter=self._glob).inputFiles()

    def _pieces(self, reader_factory: Callable) -> DataFrame:
        def scan(size_op: str, block_expr: str, **options: object) -> DataFrame:
            df = reader_factory().text(self.path, pathGlobFilter=self._glob, **options)
            return df.filter(
                f"_metadata.file_size {size_op} {self.whole_file_bytes}"
            ).selectExpr(
                "url_decode(replace(_metadata.file_name, '+', '%2B')) AS source_file",
                f"CAST({block_expr} AS bigint) AS block",
                "value AS text",
            )

        whole_files = scan("<=", "NULL", wholetext=True)
        return whole_files.unionByName(
            scan(">", "_metadata.file_block_start", lineSep="\n")
        )


@dataclass(frozen=True)
class CsvArchive:
    """A Parquet table with one row per file. `*` is the only wildcard in `pattern`."""

    path: str
    pattern: str = EXPORT_PATTERN
    batch_files: int | None = None

    @classmethod
    def in_folder(cls, data_dir: str, pattern: str = EXPORT_PATTERN) -> CsvArchive:
        return cls(table_path(data_dir, "export_files"), pattern)

    def count(self, spark: SparkSession) -> int:
        return self.names(spark).count()

    def names(self, spark: SparkSession) -> DataFrame:
        return self.read(spark).select("source_file")

    def read(self, spark: SparkSession) -> DataFrame:
        return self._pieces(
            spark.read.schema(to_ddl(RAW_COLUMNS["export_files"])).parquet(self.path)
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        archive = read_parquet_stream(
            spark, self.path, RAW_COLUMNS["export_files"], self.batch_files
        )
        return self._pieces(archive)

    def _pieces(self, archive: DataFrame) -> DataFrame:
        matching_files = archive.filter(
            col("file_name").rlike(glob_to_regex(self.pattern))
        )
        return matching_files.selectExpr("file_name AS source_file", "content AS text")


Exports = CsvFolder | CsvArchive


def open_exports(
    path: str, pattern: str = EXPORT_PATTERN, batch_files: int | None = None
) -> Exports:
    """Return a `CsvArchive` if the path ends in `.parquet`, otherwise a `CsvFolder`."""
    source_cls = CsvArchive if path.rstrip("/").endswith(".parquet") else CsvFolder
    return source_cls(path, pattern, batch_files)


def glob_to_regex(pattern: str) -> str:
    return r"(?s)\A" + ".*".join(map(re.escape, pattern.split("*"))) + r"\z"


def csv_records(chunks: DataFrame) -> DataFrame:
    """Split text chunks into one row per CSV record.

    Each row has `source_file`, `row_no`, the file's `field_names` and the raw `record` text. The
    header is record 0. Small files need no shuffle; records from large files are repartitioned.
    """
    if "block" in chunks.columns:
        is_large = col("block").isNotNull()
        lines = chunks.filter(is_large)
        large_dfs = [] if lines.isEmpty() else [_merge_lines_into_records(lines)]
    else:
        is_large = octet_length("text") > _LARGE_ARCHIVED_BYTES
        bucket = expr(f"row_no div {_RECORDS_PER_RUN}")
        large_dfs = [
            _split_files_into_records(chunks.filter(is_large)).repartition(
                "source_file", bucket
            )
        ]
    return union_all([_split_files_into_records(chunks.filter(~is_large)), *large_dfs])


def _split_files_into_records(files: DataFrame) -> DataFrame:
    # The outer explode keeps Catalyst from adding a filter that splits each text a second time.
    return (
        files.select("source_file", split_records(col("text")).alias("records"))
        .withColumn("field_names", split_cells(get("records", 0)))
        .selectExpr(
            "source_file",
            "field_names",
            "posexplode_outer(records) AS (row_no, record)",
        )
        .filter("row_no IS NOT NULL")
        .selectExpr("source_file", "bigint(row_no) AS row_no", "field_names", "record")
    )


def _merge_lines_into_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of large files into CSV records, processing file blocks in parallel.

    A line starts a record unless it begins inside quotes. A block's initial quote state is unknown,
    so quote states and record start counts are computed for both possibilities. A second pass over
    one summary row per block resolves each block's initial state and record offset.
    """
    block_window = Window.partitionBy("source_file", "block").orderBy("line_no")
    text = col("text")
    is_non_empty = col("text") != ""
    lines = lines.withColumns(
        {
            "line_no": monotonically_increasing_id(),
            "ends": array(
                *[
                    ends_inside_quotes(text, quoted).cast("int")
                    for quoted in (False, True)
                ]
            ),
            "text": regexp_replace(text, r"\r\z", ""),
        }
    )
    start_counts = [
        count_if(is_non_empty & (col("before")[state] == 0)) for state in (0, 1)
    ]
    annotated_lines = materialize(
        _propagate_quote_states(lines, block_window).withColumn(
            "starts", array(*[count.over(block_window) for count in start_counts])
        )
    )
    file_window = Window.partitionBy("source_file").orderBy("block")
    block_summaries = annotated_lines.groupBy("source_file", "block").agg(
        max_by("after", "line_no").alias("ends"), F.max("starts").alias("starts")
    )
    record_count = col("starts")[col("begins_quoted")]
    block_offsets = (
        _propagate_quote_states(block_summaries, file_window)
        .withColumn("begins_quoted", col("before")[0])
        .withColumn(
            "records_before", F.sum(record_count).over(file_window) - record_count
        )
        .select("source_file", "block", "begins_quoted", "records_before")
    )
    ordered_lines = sort_array(collect_list(struct("block", "line_no", "text")))
    records = materialize(
        annotated_lines.join(block_offsets, ["source_file", "block"])
        .filter(is_non_empty | (col("before")[col("begins_quoted")] == 1))
        .groupBy(
            "source_file", (col("records_before") + record_count - 1).alias("row_no")
        )
        .agg(array_join(ordered_lines["text"], "\n").alias("record"))
    )
    headers = records.filter("row_no = 0").select(
        "source_file", split_cells(col("record")).alias("field_names")
    )
    return lookup_join(records, {"source_file": headers}, "inner")


def _propagate_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the quote states `before` and `after` each row, for both initial states of the window.

    `ends` maps a row's start state to its end state (0 outside quotes, 1 inside). Each transition
    preserves, toggles or resets the state, so the state after a row is the last reset value plus
    the number of toggles since, modulo 2.
    """
    end_if_unquoted = col("ends")[0]
    end_if_quoted = col("ends")[1]
    df = df.withColumn("flips", count_if(end_if_unquoted > end_if_quoted).over(window))
    reset_base = when(end_if_unquoted == end_if_quoted, end_if_unquoted + col("flips"))

    def get_end_state(initial_state: int) -> Column:
        base = coalesce(
            last(reset_base, ignorenulls=True).over(window), lit(initial_state)
        )
        return ((base + col("flips")) % 2).cast("int")

    df = df.withColumn("after", array(get_end_state(0), get_end_state(1))).drop(
        "flips", "ends"
    )
    return df.withColumn("before", coalesce(lag("after").over(window), lit([0, 1])))
