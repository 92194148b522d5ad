"""Tests for reading CSV exports and publishing them as messages."""

import csv
import io
import json
import random
from datetime import datetime, timezone

import pytest

from tests.awkward_data import TEXTS
from tests.support import to_csv_text, collect_sorted_rows, write_table
from tillstar.functions.csv_syntax import count_cells, split_cells
from tillstar.plans.publish import publish
from tillstar.quality.export_audits import audit_files
from tillstar.schema import MESSAGE_ORDER
from tillstar.sources.exports import CsvArchive, CsvFolder, csv_records
from tillstar.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    get_offset_lag,
    open_topic,
    to_kafka,
)


def random_csv(seed, num_records):
    rng = random.Random(seed)
    texts = [text for text in TEXTS if text is not None]
    rows = [rng.choices(texts, k=rng.randint(0, 6)) for _ in range(num_records)]
    return to_csv_text([["id", "a", "b"], *rows]).replace(
        "\n", rng.choice(["\n", "\r\n"])
    )


def write_drop_folder(folder, files, **options):
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return CsvFolder(str(folder), **options)


def assert_matches_python_csv(spark, exports, files):
    expected = []
    for name, text in sorted(files.items()):
        rows = [
            row for row in csv.reader(io.StringIO(text.replace("\r\n", "\n"))) if row
        ]
        expected += [
            (name, row_no, rows[0], row, len(row)) for row_no, row in enumerate(rows)
        ]
    records = csv_records(exports.read(spark))
    cell_columns = split_cells(records.record).alias("cells"), count_cells(
        records.record
    ).alias("count")
    assert (
        collect_sorted_rows(
            records.select("source_file", "row_no", "field_names", *cell_columns)
        )
        == expected
    )


def test_whole_file_reads_match_python_csv(spark, tmp_path):
    files = {f"MOCK_DATA ({n})+é%20.csv": random_csv(n, 40) for n in range(6)}
    files["MOCK_DATA inches.csv"] = 'id,size\n1,5" bowl\n2,"a,b"\n3,6" x 7",x'
    exports = write_drop_folder(
        tmp_path / "drop", {**files, "mock_data.csv": "id\n1", "notes.txt": "x"}
    )
    assert_matches_python_csv(spark, exports, files)


def test_large_files_are_split_across_tasks_even_inside_quotes(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "400")
    files = {
        f"MOCK_DATA {n}.csv": random_csv(n, size)
        for n, size in enumerate([200, 200, 2])
    }
    files["MOCK_DATA long.csv"] = to_csv_text(
        [["id", "text"], ["1", 'say "hi"\n' * 200], ["2", ""]]
    )
    exports = write_drop_folder(tmp_path / "drop", files, whole_file_bytes=500)
    assert exports.read(session).select("block").distinct().count() > 5
    assert_matches_python_csv(session, exports, files)


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_quote_in_unquoted_field_is_literal_for_any_file_size(
    spark, tmp_path, whole_file_bytes
):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    cells = [
        '5" bowl',
        '6" x 7"',
        'x"',
        '"a,b"',
        '"two\n\nlines"',
        '"\n""\n"',
        '",\n,"',
        '""',
        "x",
    ]
    records = [",".join(rng.choices(cells, k=3)) for _ in range(300)]
    files = {"MOCK_DATA.csv": "\n".join(["id,a,b", *records])}
    exports = write_drop_folder(
        tmp_path / "drop", files, whole_file_bytes=whole_file_bytes
    )
    assert_matches_python_csv(session, exports, files)


def test_reads_large_archived_file(spark, tmp_path):
    long_rows = [[str(number), "x," * 1000] for number in range(2500)]
    files = {
        "MOCK_DATA big.csv": to_csv_text(long_rows),
        "MOCK_DATA.csv": random_csv(1, 9),
    }
    rows = [{"file_name": name, "content": text} for name, text in files.items()]
    write_table(tmp_path / "files.parquet", "export_files", rows)
    assert_matches_python_csv(spark, CsvArchive(str(tmp_path / "files.parquet")), files)


def test_folder_audit_lists_empty_and_non_export_files(spark, tmp_path):
    files = {"MOCK_DATA (1).csv": "", "other.csv": "id,x\n1\n1,2,3\n1,2"}
    audit = audit_files(spark, write_drop_folder(tmp_path / "drop", files, pattern="*"))
    assert collect_sorted_rows(audit.drop("missing_columns")) == [
        ("MOCK_DATA (1).csv", True, 0, 0, 0, []),
        ("other.csv", False, 3, 1, 1, ["x"]),
    ]


def sent(spark, topic):
    rows = collect_sorted_rows(
        topic.read(spark), *MESSAGE_ORDER, "msg_key", "msg_value"
    )
    return [(key, json.loads(value)) for *_, key, value in rows]


def test_publishes_fields_and_source_metadata_in_file_order(cluster, tmp_path, target):
    files = {
        "MOCK_DATA (9).csv": 'id,a\n1,"}\n"""\n,x,surplus\n3',
        "MOCK_DATA (10).csv": "b,b\n1,2",
    }
    topic = FolderTopic(target)
    published = publish(cluster, write_drop_folder(tmp_path / "drop", files), topic)
    messages = sent(cluster, topic)
    payload_times = [value.pop("_timestamp") for _, value in messages]
    assert payload_times == sorted(set(payload_times))
    message_times = [
        ts.replace(tzinfo=timezone.utc)
        for (ts,) in collect_sorted_rows(topic.read(cluster), "msg_ts")
    ]
    assert payload_times == [ts.timestamp() for ts in message_times]
    assert messages == [
        (f"{payload_times[0]:.6f}", {"b": "2", "_source_file": "MOCK_DATA (10).csv"}),
        ("1", {"id": "1", "a": '}\n"', "_source_file": "MOCK_DATA (9).csv"}),
        (None, {"id": "", "a": "x", "_source_file": "MOCK_DATA (9).csv"}),
        ("3", {"id": "3", "a": None, "_source_file": "MOCK_DATA (9).csv"}),
    ]
    assert (published.files, published.sent, published.skipped) == (2, 4, 0)


def test_second_publish_continues_from_last_offset(spark, tmp_path, target):
    exports = write_drop_folder(tmp_path / "drop", {"MOCK_DATA.csv": "id\n1\n2"})
    for _ in range(2):
        publish(spark, exports, FolderTopic(target))
    messages = collect_sorted_rows(
        FolderTopic(target).read(spark), "msg_offset", "msg_key"
    )
    assert messages == [(0, "1"), (1, "2"), (2, "1"), (3, "2")]


def test_oversized_record_is_logged_and_skipped(spark, tmp_path, target, caplog):
    exports = write_drop_folder(
        tmp_path / "drop", {"MOCK_DATA.csv": f"id,a\n1,x\n2,{'x' * 500}\n3,x"}
    )
    topic = FolderTopic(target, max_message_bytes=400)
    published = publish(spark, exports, topic)
    assert [key for key, _ in sent(spark, topic)] == ["1", "3"]
    assert (published.sent, published.skipped, published.messages.count()) == (2, 1, 2)
    assert "MOCK_DATA.csv record 2" in caplog.text


def test_all_skipped_records_are_persisted(spark, tmp_path, target):
    exports = write_drop_folder(
        tmp_path / "drop", {"MOCK_DATA.csv": "a\n" + f"{'x' * 200}\n" * 1500}
    )
    topic = FolderTopic(target, max_message_bytes=150)
    assert (
        publish(spark, exports, topic).skipped == 1500 and topic.read(spark).isEmpty()
    )
    unsent_rows = collect_sorted_rows(
        spark.read.parquet(topic.unsent_path), "row_no", "msg_key"
    )
    assert [row_no for row_no, _ in unsent_rows] == list(range(1, 1501))
    assert [key for _, key in unsent_rows] == sorted({key for _, key in unsent_rows})


def test_kafka_round_trip_preserves_partition_order_and_timestamps(cluster):
    messages = cluster.range(60, numPartitions=4).selectExpr(
        "id * 7 % 60 AS sent_micros",
        "string(id % 5) AS msg_key",
        "string(sent_micros) AS msg_value",
    )
    records = to_kafka(messages, partitions=3)
    produced = records.selectExpr(
        "spark_partition_id()", "partition", "int(value)", "key"
    ).collect()
    assert produced == sorted(produced) and all(
        task == partition for task, partition, *_ in produced
    )
    assert len({(key, partition) for _, partition, _, key in produced}) == 5
    consumed = from_kafka(records.selectExpr("*", "now() AS timestamp", "0L AS offset"))
    assert collect_sorted_rows(consumed, "msg_ts", "msg_value") == [
        (datetime(1970, 1, 1, microsecond=n), str(n)) for n in range(60)
    ]


@pytest.mark.parametrize("options", ["", "?partitions=0"])
def test_kafka_send_requires_partition_count(spark, options):
    messages = spark.range(3).selectExpr(
        "id AS sent_micros", "'k' AS msg_key", "'v' AS msg_value"
    )
    with pytest.raises(ValueError, match="partition count"):
        open_topic(f"kafka://a:1/sales{options}").send(messages)


def test_open_topic_parses_uris():
    topic = open_topic("kafka://a:1,b:2/sales")
    assert topic == KafkaTopic("a:1,b:2", "sales")
    assert topic.read_options["startingOffsets"] == "earliest"
    assert topic.write_options["kafka.acks"] == "all"
    ssl_topic = open_topic(
        "kafka://a:1/sales?kafka.security.protocol=SSL", per_batch=50
    )
    assert (
        ssl_topic.read_options["kafka.security.protocol"],
        ssl_topic.batch_messages,
    ) == ("SSL", 50)
    large_message_topic = open_topic(
        "kafka://a:1/sales?kafka.max.request.size=9000000&partitions=4"
    )
    assert (
        large_message_topic.max_message_bytes > 8_990_000
        and large_message_topic.partitions == 4
    )
    assert open_topic("/data/sales") == FolderTopic("/data/sales")
    with pytest.raises(ValueError):
        open_topic("kafka://a:1")


def test_kafka_records_convert_to_messages_with_utc_timestamps(cluster):
    records = cluster.sql(
        """SELECT TIMESTAMP '2025-03-09 05:45:00Z' AS timestamp, 2 AS partition, 7L AS offset,
                  CAST(NULL AS binary) AS key, X'41FF' AS value,
                  CAST(NULL AS array<struct<key string, value binary>>) AS headers"""
    )
    assert collect_sorted_rows(from_kafka(records)) == [
        (datetime(2025, 3, 9, 5, 45), 2, 7, None, "A\ufffd")
    ]


def test_offset_lag_includes_unread_partitions():
    source = {
        "endOffset": {"sales": {"0": 4}},
        "latestOffset": {"sales": {"0": 10, "1": 3}},
    }
    assert get_offset_lag({"sources": [source]}) == 9
