"""Command-line interface for the corpus reports: `python -m tillstar.llm --help`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillstar.llm.queries import REPORTS
from tillstar.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    epilog = "\n".join(
        f"{name:<23}{report.__doc__}" for name, report in REPORTS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tillstar.llm",
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("report", choices=REPORTS, metavar="report")
    parser.add_argument("data", help="a folder of <table>.parquet")
    parser.add_argument("output", help="a new Parquet folder for the result")
    args = parser.parse_args(argv)
    spark = spark or build_session(f"tillstar {args.report}")
    REPORTS[args.report](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
