"""The main job: stream sale messages, upserting five dimensions and appending to a fact table."""

from __future__ import annotations

import posixpath
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.parsing import parse_messages
from tillstar.plans.star import Star
from tillstar.reports.load_checks import enrich_facts
from tillstar.sources.topics import FolderTopic
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming.job import StreamJob


class StarLoad(StreamJob):
    """Loads messages into an empty star schema, or one bootstrapped from the `start_from` folder.

    The job uses no watermark or Spark state. Each dimension row stores the position of its source
    record, so arbitrarily late messages are still applied in the correct order.

    The first run fails if the target already contains a star schema, unless `start_from` or
    `replace` is set. With `strict`, a constraint violation fails the stream before the batch is
    committed.
    """

    def __init__(
        self, start_from: str | None = None, replace: bool = False, strict: bool = False
    ):
        self.start_from = start_from
        self.replace = replace
        self.strict = strict

    @classmethod
    def progress_in(cls, target: str) -> str:
        """Return the checkpoint path, shared so that load variants can resume from one another."""
        return posixpath.join(target, "progress", StarLoad.__name__)

    def prepare(self, warehouse: Warehouse) -> None:
        star = Star(warehouse)
        if self.start_from:
            star.start_from(self.start_from)
        elif self.replace or star.is_empty:
            star.create()
        else:
            raise FileExistsError(
                f"{warehouse.root} holds a star; start from it or replace it"
            )

    def apply(self, warehouse: Warehouse, batch: DataFrame) -> dict[str, Any]:
        return dict(
            vars(Star(warehouse).load(parse_messages(batch), strict=self.strict))
        )

    def result(self, warehouse: Warehouse) -> DataFrame:
        return enrich_facts(Star(warehouse).tables())


def stream_star_load(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Stream the messages into an empty star schema and return the enriched facts."""
    job = StarLoad(strict=strict)
    topic = FolderTopic.in_folder(data_dir).for_load_at(spark, target)
    return job.result(job.drain(topic.read_stream(spark), target))
