"""Tests that streaming results do not depend on batch boundaries, arrival order or restarts."""

import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from tests.support import (
    to_export_csv,
    message,
    record,
    collect_sorted_rows,
    write_data_folder,
    write_table,
)
from tillstar.plans.end_to_end import load_exports
from tillstar.sources.exports import CsvFolder
from tillstar.sources.tables import DEAD_LETTERS, QUARANTINE, read_table
from tillstar.sources.topics import FolderTopic
from tillstar.sources.warehouse import Table, Warehouse
from tillstar.streaming.feeds import (
    CsvFolderLoad,
    forward_deduplicated_messages,
)
from tillstar.streaming.operations import (
    run_restart_drill,
    stream_load_monitor,
    stream_star_restart,
)
from tillstar.streaming.sequences import CustomerSessions, PriceChanges
from tillstar.streaming.star_load import StarLoad, stream_star_load


def write_topic_batch(topic_dir, batch_id, messages):
    """Atomically add one batch of messages to a topic directory and return the topic."""
    write_table(topic_dir / "_arriving", "sale_messages", messages)
    (topic_dir / "_arriving").rename(topic_dir / f"{batch_id}.parquet")
    return FolderTopic(str(topic_dir), batch_files=1)


def stop_after_next_write(job):
    def write_then_fail(*batch_args):
        del job.write_batch
        job.write_batch(*batch_args)
        raise RuntimeError("stopped for the test")

    job.write_batch = write_then_fail


def test_restart_preserves_ids_and_does_not_duplicate_rejected_records(
    spark, tmp_path, target, caplog
):
    for batch_id in range(3):
        payloads = [record(), record(sale_date=""), "no JSON"]
        messages = [
            message(3 * batch_id + n, payload) for n, payload in enumerate(payloads)
        ]
        topic = write_topic_batch(tmp_path / "topic", batch_id, messages)
    with caplog.at_level("INFO", "tillstar"):
        star = run_restart_drill(spark, topic, target, str(tmp_path / "progress"))
    assert "Batch 1 was written before" in caplog.text
    assert [
        star.warehouse.read(table).count() for table in (DEAD_LETTERS, QUARANTINE)
    ] == [3, 3]
    facts_df = star.table("fact_sales")
    assert (
        collect_sorted_rows(facts_df, "store_id")
        == collect_sorted_rows(star.table("dim_store"), "store_id") * 3
    )
    assert len(set(collect_sorted_rows(facts_df, "sale_id"))) == 3


def iter_batch_results(spark, job, base_dir, batches, *columns):
    for batch_id, messages in enumerate(batches):
        stream_df = write_topic_batch(
            base_dir / "topic", batch_id, messages
        ).read_stream(spark)
        yield collect_sorted_rows(
            job.result(job.drain(stream_df, str(base_dir / "target"))), *columns
        )


def test_late_sale_merges_two_sessions(spark, tmp_path):
    def make_sale(minute, product_id):
        return message(minute, record(sale_product_id=product_id))

    batches = [
        [
            make_sale(0, "1"),
            make_sale(100, "1"),
            make_sale(160, "1"),
            make_sale(191, "0"),
        ],
        [make_sale(130, "2")],
    ]
    before, after = iter_batch_results(
        spark, CustomerSessions(), tmp_path, batches, "sales", "products"
    )
    assert before == [(1, 0), (1, 1), (1, 1), (1, 1)] and after == [
        (1, 0),
        (1, 1),
        (3, 2),
    ]


def test_late_message_corrects_reported_price_change(spark, tmp_path):
    def make_sale(minute, price):
        return message(minute, record(product_price=price))

    batches = [
        [make_sale(0, "1"), make_sale(10, "1"), make_sale(30, "2")],
        [make_sale(20, "2")],
    ]
    columns = "msg_offset", "old_price", "new_price"
    before, after = iter_batch_results(
        spark, PriceChanges(), tmp_path, batches, *columns
    )
    assert (before, after) == ([(30, 1, 2)], [(20, 1, 2)])


@pytest.mark.parametrize("job", [PriceChanges, CustomerSessions])
def test_late_message_recomputes_only_affected_key(spark, tmp_path, target, job):
    def make_sale(key, minute):
        return message(
            minute + key, record(sale_product_id=key, sale_customer_id=key), minute
        )

    write_topic_batch(
        tmp_path / "topic",
        0,
        [make_sale(key, minute) for key in (1, 2, 3) for minute in (10, 500)],
    )
    topic = write_topic_batch(
        tmp_path / "topic", 1, [make_sale(1, 0), make_sale(2, 900), make_sale(3, 900)]
    )
    commits_df = job().drain(topic.read_stream(spark), target).log({"reopened": "int"})
    assert collect_sorted_rows(commits_df.dropna(), "reopened") == [(0,), (1,)]


def test_deduplicates_messages_across_restarts(spark, tmp_path, target):
    first_batch = [
        message(0, "a"),
        message(1, "a"),
        message(2, "a", key="k"),
        message(3, None),
    ]
    for batch_id, messages in enumerate(
        [first_batch, [message(9000, "a"), message(9001, "b", key="k")]]
    ):
        stream_df = write_topic_batch(
            tmp_path / "topic", batch_id, messages
        ).read_stream(spark)
        forward_deduplicated_messages(stream_df, target).awaitTermination()
    deduplicated_rows = collect_sorted_rows(
        FolderTopic(target).read(spark), "msg_key", "msg_value"
    )
    assert deduplicated_rows == [("k", "a"), ("k", "b"), (None, "a")]
    assert any(
        Path(target).glob("_progress/state/**/*.changelog")
    ), "the state is not in RocksDB"


def test_loads_each_new_export_exactly_once(spark, tmp_path, target):
    landing_dir = tmp_path / "drop"
    job = CsvFolderLoad()
    landing_dir.mkdir()
    file_batches = [
        {"MOCK_DATA 2.csv": [record(), record(sale_date="")], "other.csv": [record()]},
        {
            "MOCK_DATA 1.csv": [record()] * 9,
            "MOCK_DATA 3.csv": [record(without=["store_city"])],
        },
    ]
    for files in file_batches:
        for filename, records in files.items():
            (landing_dir / filename).write_text(to_export_csv(*records))
        stream_df = CsvFolder(str(landing_dir), whole_file_bytes=3000).read_stream(
            spark
        )
        warehouse = job.drain(stream_df, target)
    loaded_rows = collect_sorted_rows(job.result(warehouse), "source_file", "row_no")
    assert loaded_rows == [
        *[("MOCK_DATA 1.csv", n) for n in range(1, 10)],
        ("MOCK_DATA 2.csv", 1),
    ]
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "source_file", "row_no") == [
        ("MOCK_DATA 2.csv", 2)
    ]
    assert collect_sorted_rows(warehouse.read(DEAD_LETTERS), "missing_keys") == [
        (["store_city"],)
    ]


def test_monitor_reports_running_load_without_side_effects(spark, tmp_path, target):
    for batch_id in range(3):
        messages = [message(3 * batch_id + n, record()) for n in range(3)]
        topic = write_topic_batch(
            tmp_path / "sale_messages.parquet", batch_id, messages
        )
    query = StarLoad().start(
        topic.read_stream(spark), target, interval="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        version = Warehouse(spark, target).version
        history_df = stream_load_monitor(spark, str(tmp_path), target)
        batch_metrics = collect_sorted_rows(
            history_df, "batch_id", "messages", "facts", "backlog", "retries"
        )
        assert query.isActive and Warehouse(spark, target).version == version
    finally:
        query.stop()
    assert batch_metrics == [(0, 3, 3, 6, 0), (1, 3, 3, 3, 0), (2, 3, 3, 0, 0)]
    assert (
        history_df.filter("messages_per_second > 0 AND write_seconds > 0").count() == 3
    )


def test_load_resumes_after_restart_and_other_jobs_cannot_overwrite_target(
    spark, tmp_path, target
):
    def write_input_messages(count):
        messages = [message(n, record(id=n + 1)) for n in range(count)]
        return write_data_folder(tmp_path / "data", sale_messages=messages)

    stream_star_restart(spark, write_input_messages(3), target)
    facts_df = stream_star_load(spark, write_input_messages(4), target)
    assert collect_sorted_rows(facts_df, "source_sale_id") == [(1,), (2,), (3,), (4,)]
    stream_df = FolderTopic.in_folder(write_input_messages(1)).read_stream(spark)
    with pytest.raises(FileExistsError, match="holds a star"):
        StarLoad().drain(stream_df, target, progress=str(tmp_path / "fresh"))
    with pytest.raises(FileNotFoundError, match="stays as it is"):
        load_exports(spark, CsvFolder(str(tmp_path / "data")), target)
    assert read_table(spark, target, "fact_sales").count() == 4


def test_strict_stream_fails_on_constraint_violation(spark, tmp_path, target):
    topic = write_topic_batch(
        tmp_path / "topic", 0, [message(0, record()), message(1, record(sale_date=""))]
    )
    with pytest.raises(StreamingQueryException, match="break a constraint"):
        StarLoad(strict=True).drain(topic.read_stream(spark), target)
    assert read_table(spark, target, "fact_sales").isEmpty()


OFFSETS = Table("offsets", {"msg_offset": "bigint"})
