"""Document DataFrame wrapper that prevents name collisions between operator and input columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillstar.llm.batches import Batches, ColumnValues, chunks, map_batches
from tillstar.sources.tables import table_path

KEY = ["rank", "variant"]
"""Composite document key: the id (or a surrogate) and a hash to distinguish texts sharing an id."""
KEY_SCHEMA = "rank bigint, variant int"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `benchmark`, `labels`, `pages` or `embeddings` from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Corpus:
    """Documents with `KEY`, `doc_id` and `text` columns; all others are renamed by position."""

    rows: DataFrame
    names: dict[str, str]

    @classmethod
    def of(cls, documents_df: DataFrame) -> Corpus:
        names = {
            name.lower() if name.lower() in ("doc_id", "text") else f"_{position}": name
            for position, name in enumerate(documents_df.columns)
        }
        surrogate_id = shiftrightunsigned(xxhash64("text"), 2) + 2**62
        rank = coalesce(col("doc_id").cast("bigint"), surrogate_id)
        key_cols = {"rank": rank, "variant": F.hash("text")}
        return cls(documents_df.toDF(*names).withColumns(key_cols), names)

    @property
    def texts(self) -> DataFrame:
        return self.rows.select(*KEY, "text")

    def text_bytes(self) -> int:
        return self.rows.agg(F.sum(octet_length("text"))).first()[0] or 0

    def joined(self, results_df: DataFrame, how: str = "left") -> Corpus:
        """Join a DataFrame that has at most one row per `KEY`."""
        return replace(self, rows=self.rows.join(results_df, KEY, how))

    def with_results(self, **results: Column) -> DataFrame:
        """Return the input columns plus `results`, which replace any columns of the same name."""
        input_cols = [
            results.get(name.lower(), col(alias)).alias(name)
            for alias, name in self.names.items()
        ]
        input_names = {name.lower() for name in self.names.values()}
        new_cols = [
            value.alias(name)
            for name, value in results.items()
            if name not in input_names
        ]
        return self.rows.select(*input_cols, *new_cols)

    def annotated(
        self, annotate: Callable[[pa.RecordBatch], ColumnValues], schema: str
    ) -> DataFrame:
        """Apply `annotate` to each chunk of rows and add its columns as in `with_results`."""
        result_schema = StructType.fromDDL(schema)
        passthrough_cols = [
            name for name in self.names if name not in result_schema.names
        ]

        def annotate_batches(batches: Batches) -> Iterator[ColumnValues]:
            for chunk in chunks(batches):
                yield {
                    **{name: chunk[name] for name in passthrough_cols},
                    **annotate(chunk),
                }

        output_schema = StructType(
            [*(self.rows.schema[name] for name in passthrough_cols), *result_schema]
        )
        corpus = replace(
            self, rows=map_batches(self.rows, annotate_batches, output_schema)
        )
        return corpus.with_results(**{name: col(name) for name in result_schema.names})
