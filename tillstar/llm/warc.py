"""Write web pages to WARC archives with deduplicated payloads, and read such archives back.

Only headers are shuffled by payload digest, to choose the response that the other captures
revisit. Payloads are shuffled once, by capture key, so a page that makes up much of a crawl does
not cause skew. Archives go through Spark's file writer, so they are written atomically.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    length,
    md5,
    sha1,
    struct,
    to_json,
    unhex,
)

from tillstar.llm import warc_format
from tillstar.llm.batches import CHUNK_BYTES, Batches, ColumnValues, chunks, map_batches
from tillstar.llm.staging import shuffle_cleanup_enabled, staged
from tillstar.operators.lookup import lookup_join
from tillstar.sources import files

_SUFFIX = ".warc.gz"
_COPIES_PER_ROW = 10_000
_RECORD_COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "date": "string",
    "record_id": "string",
    "record_type": "string",
    "original_id": "string",
    "payload_digest": "string",
    "payload_bytes": "bigint",
    "payload": "binary",
}


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_bytes: int = 0,
    archive_bytes: int = 32 * 2**20,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to a new `output_dir`.

    Payloads of at least `min_bytes` are deduplicated: the row with the largest `page_id` becomes
    the response and the others, including duplicate rows, become revisits. Smaller payloads are
    always written as responses. `html` may be string or binary, and null is treated as empty. A
    null id sorts lowest and is omitted from the header, and a null URL becomes `about:blank`. Other
    columns are not read.

    Every record gets a new id and the timestamp of this run. Archives are capped at roughly
    `archive_bytes`, and a task needs a few times that much memory.
    """
    payload_expr = "coalesce(binary(html), X'') AS payload"
    captures_df = pages.selectExpr("bigint(page_id) AS page_id", "url", payload_expr)
    captures_df = captures_df.withColumn("digest", unhex(sha1("payload")))
    capture_key = to_json(struct("page_id", "url", "digest"))
    captures_df = captures_df.withColumn("capture", unhex(md5(capture_key)))
    headers_df = staged(
        captures_df.groupBy(
            "capture", "page_id", "url", "digest", length("payload").alias("size")
        ).agg(count("*").alias("copies"))
    )
    latest = F.max(struct("page_id", "capture", "url")).alias("original")
    originals = headers_df.filter(col("size") >= min_bytes).groupBy("digest")
    originals = originals.agg(latest, F.sum("copies").alias("total")).filter(
        "total > 1"
    )
    resolved_df = staged(
        lookup_join(headers_df, {"digest": staged(originals.drop("total"))})
    )

    # Duplicate rows are numbered copies of one capture. Each row below covers a range of copies.
    response_count_expr = "CASE WHEN original IS NULL THEN copies ELSE int(original.capture = capture) END"
    resolved_df = resolved_df.withColumn("responses", expr(response_count_expr))
    payloads_df = captures_df.select("capture", "payload").dropDuplicates(["capture"])
    responses_df = resolved_df.filter("responses > 0").join(payloads_df, "capture")
    range_start_expr = (
        f"explode(sequence(responses, copies - 1, {_COPIES_PER_ROW})) AS first"
    )
    revisits_df = resolved_df.filter("copies > responses").selectExpr(
        "*", range_start_expr
    )
    records_df = responses_df.selectExpr(
        "*", "0L AS first", "responses AS end"
    ).unionByName(
        revisits_df.repartition("capture", "first").selectExpr(
            "*", f"least(first + {_COPIES_PER_ROW}, copies) AS end", "NULL AS payload"
        )
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    build_archives = partial(
        _build_archives, run=uuid.uuid4(), date=date, archive_bytes=archive_bytes
    )
    _write_files(map_batches(records_df, build_archives, "archive string"), output_dir)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records from the `.warc` and `.warc.gz` files in `input_dir`.

    A response has its `payload`, `payload_bytes` and a `payload_digest` computed from the payload.
    A revisit has the digest from its header and the `original_id` of the record it refers to, if
    any. A task holds one compressed file in memory at a time, and a corrupt file fails the read.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_COLUMNS.items()
    )
    return map_batches(
        reader.load(input_dir).select("path", "content"), _parse_archives, schema
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to responses on payload digest, adding the response's page id as `refers_to`.

    A revisit inherits the response's `payload_bytes`, and its `payload` unless the caller dropped
    that column. These are null if no response matches; if several do, the one with the largest
    `page_id` is used.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    records = staged(records)
    is_revisit = col("record_type") == "revisit"
    responses_df = records.filter(~is_revisit)
    revisits_df = records.filter(is_revisit).drop(*payload_cols)
    referenced_df = responses_df.join(
        revisits_df.select("payload_digest").distinct(), "payload_digest", "semi"
    )
    latest = F.max(struct(col("page_id").alias("refers_to"), *payload_cols)).alias(
        "latest"
    )
    originals_df = (
        referenced_df.groupBy("payload_digest")
        .agg(latest)
        .select("payload_digest", "latest.*")
    )
    resolved_df = lookup_join(revisits_df, {"payload_digest": staged(originals_df)})
    return responses_df.unionByName(resolved_df, allowMissingColumns=True)


def _build_archives(
    batches: Batches, run: uuid.UUID, date: str, archive_bytes: int
) -> Iterator[ColumnValues]:
    """Yield each archive without its last byte, which the text writer adds back as `lineSep`."""
    archive = bytearray()
    for chunk in chunks(batches, column="payload"):
        for row in chunk.to_pylist():
            for copy_idx in range(row["first"], row["end"]):
                archive = archive or bytearray(_encode_info_record(date))
                archive += _encode_capture_record(row, copy_idx, run, date)
                if len(archive) >= archive_bytes:
                    yield {"archive": [memoryview(archive)[:-1]]}
                    archive = bytearray()
    if archive:
        yield {"archive": [memoryview(archive)[:-1]]}


def _encode_info_record(date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    block = b"software: tillstar\r\nformat: WARC File Format 1.1\r\n"
    return warc_format.encode_record(fields, block)


def _encode_capture_record(
    row: dict[str, Any], copy_idx: int, run: uuid.UUID, date: str
) -> bytes:
    def make_record_id(capture_key: bytes, copy_idx: int) -> str:
        # Ids are deterministic so that a revisit can refer to a response written by another task.
        return f"<{uuid.uuid5(run, f'{capture_key.hex()}/{copy_idx}').urn}>"

    original = row["original"]
    is_revisit = row["payload"] is None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(row["capture"], copy_idx),
        "WARC-Date": date,
        "WARC-Target-URI": warc_format.escape_uri(row["url"]),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{warc_format.encode_base32(row['digest'])}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD,
            "WARC-Refers-To": make_record_id(original["capture"], 0),
            "WARC-Refers-To-Target-URI": warc_format.escape_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    header_lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]
    block = "\r\n".join(
        [*header_lines, f"Content-Length: {row['size']}", "", ""]
    ).encode()
    return warc_format.encode_record(
        fields, block if is_revisit else block + row["payload"]
    )


def _write_files(archives: DataFrame, output_dir: str) -> None:
    spark = archives.sparkSession
    with shuffle_cleanup_enabled(spark):
        archives.write.options(maxRecordsPerFile=1, lineSep=warc_format.LAST_BYTE).text(
            output_dir
        )
    for filename in files.list_names(spark, output_dir):
        if filename.endswith(".txt"):
            path = posixpath.join(output_dir, filename)
            files.rename(spark, path, path.removesuffix(".txt") + _SUFFIX)


def _parse_archives(batches: Batches) -> Iterator[ColumnValues]:
    rows: list[tuple] = []
    buffered_bytes = 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for row in _parse_archive(path.as_py(), content.as_py()):
                rows.append(row)
                buffered_bytes += 512 + len(row[-1] or b"")
                if buffered_bytes >= CHUNK_BYTES:
                    yield dict(zip(_RECORD_COLUMNS, zip(*rows)))
                    rows, buffered_bytes = [], 0
    if rows:
        yield dict(zip(_RECORD_COLUMNS, zip(*rows)))


def _parse_archive(path: str, content: bytes) -> Iterator[tuple]:
    try:
        for record in warc_format.decode_records(content):
            if record.fields.get("warc-type") in ("response", "revisit"):
                yield _record_to_row(record)
    except (EOFError, KeyError, OSError, ValueError) as error:
        raise ValueError(f"{path} is damaged: {error}") from error


def _record_to_row(record: warc_format.Record) -> tuple:
    field_names = ("page-id", "target-uri", "date", "record-id", "type", "refers-to")
    page_id, *header_values = (
        record.fields.get(f"warc-{name}") for name in field_names
    )
    if record.fields["warc-type"] == "response":
        payload = record.payload
        payload_values = warc_format.payload_digest(payload), len(payload), payload
    else:
        _, _, declared_digest = record.fields.get("warc-payload-digest", "").rpartition(
            ":"
        )
        payload_values = declared_digest.upper(), None, None
    return int(page_id) if page_id else None, *header_values, *payload_values
