"""Test the CLI end to end, from CSV exports to reports."""

from pathlib import Path

import pytest

from tests.support import (
    to_export_csv,
    message,
    record,
    collect_sorted_rows,
    write_data_folder,
)
from tillstar.catalog import JOBS
from tillstar.cli import main
from tillstar.sources.tables import read_table
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.live_totals import COUNTRY_REVENUE
from tillstar.streaming.operations import get_load_history


@pytest.fixture
def run(spark, capsys):
    """Return a function that runs a CLI command, asserts success and returns its stdout."""

    def run_command(*args):
        assert main(list(map(str, args)), spark) == 0
        return capsys.readouterr().out

    return run_command


def write_drop_folder(folder, file_numbers, records_per_file):
    """Write CSV exports that share the same IDs, with the file number in `customer_country`."""
    folder.mkdir()
    id_columns = ("id", "sale_customer_id", "sale_seller_id", "sale_product_id")
    for file_number in file_numbers:
        rows = [
            record(
                **dict.fromkeys(id_columns, n),
                store_name=n % 400,
                customer_country=f"land {file_number}",
            )
            for n in range(1, records_per_file + 1)
        ]
        (folder / f"MOCK_DATA ({file_number}).csv").write_text(to_export_csv(*rows))
    return folder


def test_load_exports_builds_star_schema(run, tmp_path, target):
    stdout = run(
        "load-exports", write_drop_folder(tmp_path / "drop", range(1, 11), 1000), target
    )
    assert dict(line.split() for line in stdout.splitlines()[:6]) == {
        "dim_customer": "1000",
        "dim_product": "1000",
        "dim_seller": "1000",
        "dim_store": "400",
        "dim_supplier": "1",
        "fact_sales": "10000",
    }
    assert "|1|land9|10000|35000.00|" in stdout.replace(" ", "")


def test_publish_load_tidy_and_query(spark, run, tmp_path, target):
    topic_dir = tmp_path / "topic"
    output_dir = str(tmp_path / "output")
    for file_number in (2, 1):
        run(
            "publish",
            write_drop_folder(tmp_path / f"drop{file_number}", [file_number], 3),
            topic_dir,
        )
        run("load", topic_dir, target, "--backlog")
    assert "messages_per_second" in run("history", target)
    superseded_dirs = run("tidy", target).splitlines()
    assert len(superseded_dirs) == 10 and all(
        Path(folder).is_dir() for folder in superseded_dirs
    )
    statement = """SELECT country, count(*) AS sales FROM fact_sales
                   JOIN dim_customer USING (customer_id) GROUP BY country"""
    run("sql", target, statement, "--output", output_dir)
    assert collect_sorted_rows(spark.read.parquet(output_dir)) == [("land 1", 6)]
    assert "land 1" in run("run", target, "revenue_by_country")


def test_backfill_then_follow_and_load_incrementally(spark, run, tmp_path, target):
    data_dir = write_data_folder(
        tmp_path / "data",
        export_rows=[
            {"source_file": "a", "row_no": 1, **record(customer_country="old")}
        ],
        sale_messages=[
            message(offset, record(customer_country="new")) for offset in (0, 1)
        ],
    )
    topic_dir = tmp_path / "deduplicated"
    live_dir = str(tmp_path / "live")
    run("backfill", f"{data_dir}/export_rows.parquet", target)
    run("dedupe", f"{data_dir}/sale_messages.parquet", topic_dir)
    run("follow", topic_dir, live_dir, "--table", "country-revenue", "--star", target)
    assert collect_sorted_rows(Warehouse(spark, live_dir).read(COUNTRY_REVENUE)) == [
        (1, "new", 2, 7)
    ]
    run("load", topic_dir, target, "--start-from", target)
    first_sale, second_sale = collect_sorted_rows(
        read_table(spark, target, "fact_sales"), "sale_id", "store_id"
    )
    assert first_sale[0] < second_sale[0] and first_sale[1] == second_sale[1]


def test_watch_loads_one_file_per_batch(spark, run, tmp_path, target):
    run(
        "watch",
        write_drop_folder(tmp_path / "drop", [1, 2], 3),
        target,
        "--per-batch",
        1,
    )
    assert collect_sorted_rows(
        get_load_history(Warehouse(spark, target)), "batch_id", "facts"
    ) == [(0, 3), (1, 3)]


def test_compare_reports_no_differences_for_identical_inputs(
    spark, run, awkward_dir, target
):
    run("compare", awkward_dir, awkward_dir, "--output", target)
    diff_df = spark.read.parquet(target).filter("unchanged > 0")
    assert (
        collect_sorted_rows(diff_df, "changed", "removed", "added") == [(0, 0, 0)] * 6
    )


def test_jobs_command_lists_all_jobs(run):
    assert [line.split()[0] for line in run("jobs").splitlines()] == list(JOBS)


def test_failed_commands_return_nonzero_exit_code(
    spark, tmp_path, awkward_dir, target, caplog
):
    assert main(["load-exports", str(tmp_path / "nowhere"), target], spark) == 1
    assert not Path(target).exists()
    assert main(["run", awkward_dir, "constraint_quarantine", "--strict"], spark) == 1
    assert main(["run", awkward_dir, "revenue_cube", "--strict"], spark) == 1
    assert "revenue_cube takes no --strict" in caplog.text
