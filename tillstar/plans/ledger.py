"""Track the messages and CSV records loaded into each warehouse table to keep loads idempotent.

A message is identified by partition and offset, and a CSV record by file and row number. These
numbers are mostly consecutive, so the ledger stores them as a bitmap of 64-bit words. Bits in gaps
remain unset so late-arriving messages can still be loaded. Batches are compared with the ledger
word by word; a row-level join is needed only when a batch has been partially loaded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    col,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from tillstar.operators.lookup import lookup_join
from tillstar.scratch import materialize, materialize_with_metrics
from tillstar.sources.tables import LOADED_RECORDS
from tillstar.sources.warehouse import Warehouse

_BITMAP_WORD_KEYS = ("source", "word")


class InputBatch:
    """A batch of messages, or CSV records with `source_file` and `row_no`, to be loaded."""

    def __init__(self, warehouse: Warehouse, rows: DataFrame):
        self.warehouse, self.rows = warehouse, rows
        warehouse.ensure(LOADED_RECORDS)
        if "msg_offset" in rows.columns:
            source_expr = "concat('partition ', msg_partition)"
            offset_col = "msg_offset"
        else:
            source_expr = "concat('file ', source_file)"
            offset_col = "row_no"
        self._placed = rows.selectExpr(
            "*",
            f"{source_expr} AS source",
            f"shiftright({offset_col}, 6) AS word",
            f"shiftleft(1L, int({offset_col} & 63)) AS bit",
        )
        self._words = self._placed.groupBy(*_BITMAP_WORD_KEYS).agg(
            bit_or("bit").alias("bits")
        )

    def unloaded(
        self, consumers: Collection[str]
    ) -> Iterator[tuple[list[str], DataFrame]]:
        """Yield (consumers, pending rows) pairs, grouping consumers that need the same rows."""
        if not self.warehouse.paths(LOADED_RECORDS):
            yield list(consumers), self.rows
            return
        self._words, metrics = materialize_with_metrics(
            self._words,
            first=F.min("word"),
            last=F.max("word"),
            count=F.sum(bit_count("bits")),
        )
        ledger_df = self.warehouse.read(LOADED_RECORDS).filter(
            col("consumer").isin(*consumers)
            & col("word").between(metrics["first"], metrics["last"])
        )
        overlap_df = materialize(
            ledger_df.join(
                self._words.withColumnRenamed("bits", "offered"),
                list(_BITMAP_WORD_KEYS),
            )
            .groupBy("consumer", *_BITMAP_WORD_KEYS)
            .agg(expr("bit_or(bits & offered) AS loaded"))
            .filter("loaded != 0")
        )
        fingerprint = struct(
            F.sum(bit_count("loaded")), bit_xor(xxhash64(*_BITMAP_WORD_KEYS, "loaded"))
        )
        fingerprints = dict(overlap_df.groupBy("consumer").agg(fingerprint).collect())
        consumer_groups: dict[tuple[int, int], list[str]] = defaultdict(list)
        for consumer in consumers:
            consumer_groups[tuple(fingerprints.get(consumer, (0, 0)))].append(consumer)
        for (loaded_count, _), group in consumer_groups.items():
            if loaded_count < (metrics["count"] or 0):
                loaded_df = overlap_df.filter(col("consumer") == group[0]).drop(
                    "consumer"
                )
                yield group, self._without(loaded_df) if loaded_count else self.rows

    def note_loaded(self, consumers: Collection[str]) -> None:
        """Mark the batch as loaded for `consumers`. The entries become visible on commit."""
        entries = self._words.withColumn("consumer", explode(lit(list(consumers))))
        self.warehouse.append(LOADED_RECORDS, entries)

    def _without(self, loaded_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(self._placed, {_BITMAP_WORD_KEYS: loaded_df})
        return joined_df.filter("zeroifnull(loaded) & bit = 0").select(
            *self.rows.columns
        )
