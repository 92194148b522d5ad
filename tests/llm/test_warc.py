import base64
import gzip
import hashlib
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from tests.llm.corpora import random_text, records, table, with_conflicting_columns
from tillstar.llm import warc_format
from tillstar.llm.warc import read_archives, resolve_revisits, write_archives

# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né\x00"
PAGES = [
    *(
        (n, f"http://example.com/{n}", random_text(n % 7 if n % 2 else n, 300))
        for n in range(10, 70)
    ),
    (1, None, None),
    (2, "http://example.com/a b\r\nWARC-Type: request", ""),
    (3, "http://example.com/ü", FAKE_WARC_HEADER),
    (3, "http://example.com/ü", FAKE_WARC_HEADER),
    (None, "http://example.com/", FAKE_WARC_HEADER),
    (4, "http://example.com/long", random_text(0, 200_000)),
]


def make_pages_df(spark, rows):
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("html", pa.string())]
    )
    pages_df = with_conflicting_columns(table(spark, rows, schema))
    return pages_df.selectExpr("*", "1 AS digest", "2 AS payload")


@pytest.mark.parametrize("min_bytes", [0, 100])
def test_pages_round_trip_and_payloads_are_deduplicated(cluster, target, min_bytes):
    write_archives(make_pages_df(cluster, PAGES), target, min_bytes, archive_bytes=5000)
    expected, page_id_by_payload = [], {}
    for page_id, _, html in sorted(PAGES, key=lambda page: -(page[0] or 0)):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in page_id_by_payload else "response"
        expected.append(
            (
                page_id,
                record_type,
                page_id_by_payload.get(payload),
                len(payload),
                digest,
                payload,
            )
        )
        if len(payload) >= min_bytes:
            page_id_by_payload.setdefault(payload, page_id)
    actual = records(resolve_revisits(read_archives(cluster, target)))
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert Counter(tuple(map(row.get, columns)) for row in actual) == Counter(expected)
    records_by_id = {row["record_id"]: row for row in actual}
    assert len(records_by_id) == len(PAGES)
    for row in actual:
        if row["record_type"] == "revisit":
            original = records_by_id[row["original_id"]]
            assert (original["record_type"], original["page_id"]) == (
                "response",
                row["refers_to"],
            )


def test_archives_start_with_warcinfo_and_have_one_gzip_member_per_record(
    spark, target
):
    write_archives(make_pages_df(spark, PAGES), target, archive_bytes=5000)
    n_page_records = 0
    for path in Path(target).glob("*.warc.gz"):
        remaining_bytes = path.read_bytes()
        record_types = []
        while remaining_bytes:
            decompressor = zlib.decompressobj(wbits=31)
            [record] = warc_format.decode_records(
                decompressor.decompress(remaining_bytes)
            )
            assert decompressor.eof
            remaining_bytes = decompressor.unused_data
            record_types.append(record.fields["warc-type"])
        assert record_types[0] == "warcinfo" and set(record_types[1:]) <= {
            "response",
            "revisit",
        }
        n_page_records += len(record_types) - 1
    assert n_page_records == len(PAGES)


def test_large_record_ends_with_byte_appended_by_writer():
    encoded = warc_format.encode_record({"WARC-Type": "resource"}, bytes(2**24 + 5))
    assert encoded.endswith(warc_format.LAST_BYTE.encode())
    assert [len(record.payload) for record in warc_format.decode_records(encoded)] == [
        2**24 + 5
    ]


def test_reader_accepts_folded_headers_and_orphan_revisits_but_rejects_truncation(
    spark, tmp_path
):
    # Write a synthetic record, then a deliberately truncated copy.
    revisit = b"WARC/1.0\r\nwarc-type:\r\n revisit\r\nWARC-Payload-Digest: sha1:AB\r\n"
    revisit += b"Content-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(revisit)
    [row] = records(resolve_revisits(read_archives(spark, str(tmp_path))))
    assert (row["payload_digest"], row["refers_to"], row["payload"]) == (
        "AB",
        None,
        None,
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(revisit[:-5]))
    with pytest.raises(Exception, match="b.warc.gz is damaged"):
        records(read_archives(spark, str(tmp_path)))


def test_handles_empty_input(spark, target):
    write_archives(make_pages_df(spark, []), target)
    assert not records(resolve_revisits(read_archives(spark, target)))
