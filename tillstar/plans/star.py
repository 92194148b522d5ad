"""The warehouse star schema and the load logic shared by batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.numbering import first_free_id
from tillstar.operators.records import select_valid_sales
from tillstar.operators.upsert import (
    fold,
    to_dimension_rows,
    clear_positions,
    with_surrogate_ids,
)
from tillstar.plans.staging import LoadCounts, stage_records
from tillstar.reports.load_checks import count_duplicate_keys
from tillstar.schema import (
    DIMENSIONS,
    FACT_TABLE,
    NAME_FIELDS,
    NAMED_DIMENSIONS,
    PRIMARY_KEYS,
    STAR_COLUMNS,
    STAR_TABLE_NAMES,
    Dimension,
)
from tillstar.scratch import scratch_scope
from tillstar.session import run_concurrently
from tillstar.sources.tables import (
    DEAD_LETTERS,
    FACTS,
    LOADED_RECORDS,
    QUARANTINE,
    STAR_TABLES,
    get_star_table_paths,
)
from tillstar.sources.warehouse import Table, Warehouse, open_target

_SURROGATE_KEY_TABLES = (
    FACT_TABLE,
    *(dimension.table for dimension in NAMED_DIMENSIONS),
)


class DuplicateKeyError(ValueError):
    """Raised when a primary key, store name or supplier name is not unique."""


class Star:
    """Five dimensions, a fact table and two reject tables. The caller commits the warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @property
    def next_id(self) -> int:
        """The next surrogate id, above all ids assigned so far. Committed with the tables."""
        return self.warehouse.properties.get("next_id", 1)

    @next_id.setter
    def next_id(self, value: int) -> None:
        self.warehouse.properties["next_id"] = value

    @property
    def is_empty(self) -> bool:
        """Whether none of the six tables has any written or registered data files."""
        tables = STAR_TABLES.values()
        return not any(
            table in self.warehouse and self.warehouse.paths(table) for table in tables
        )

    def table(self, name: str) -> DataFrame:
        return self.warehouse.read(STAR_TABLES[name]).selectExpr(*STAR_COLUMNS[name])

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in STAR_TABLES}

    def with_name_ids(self, sales: DataFrame) -> DataFrame:
        """Add `store_id` and `supplier_id` by name lookup, with null for unmatched names."""
        return with_surrogate_ids(
            sales, {d: self.table(d.table) for d in NAMED_DIMENSIONS}
        )

    def create(self) -> None:
        """Create an empty star schema, dropping any existing one along with its load ledger."""
        self.warehouse.create(
            *STAR_TABLES.values(), DEAD_LETTERS, QUARANTINE, LOADED_RECORDS
        )
        self.warehouse.properties.clear()

    def start_from(self, data_dir: str) -> None:
        """Register the tables in `data_dir` that are missing from the warehouse."""
        warehouse = self.warehouse
        warehouse.ensure(DEAD_LETTERS, QUARANTINE)
        for name, paths in get_star_table_paths(self.spark, data_dir).items():
            if STAR_TABLES[name] not in warehouse:
                warehouse.adopt(STAR_TABLES[name], paths)
                self.note_foreign_ids([name])

    def restore(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace the star schema with a copy of these six tables as the base for later loads."""
        self.create()
        self.warehouse.replace_all(
            {Table(n, STAR_COLUMNS[n]): df for n, df in tables.items()}
        )
        self.note_foreign_ids(tables)

    def note_foreign_ids(self, tables: Collection[str]) -> None:
        """Flag tables with externally generated ids so that the next load assigns higher ones."""
        self._with_foreign_ids.extend(sorted({*tables} - {*self._with_foreign_ids}))

    def first_new_id(self, tables: Collection[str]) -> int:
        """Advance `next_id` past externally generated surrogate ids in `tables` and return it."""
        unchecked = {*tables} & {*self._with_foreign_ids} & {*_SURROGATE_KEY_TABLES}
        id_lookups = [
            partial(first_free_id, self.table(t), PRIMARY_KEYS[t]) for t in unchecked
        ]
        self.next_id = max([self.next_id, *run_concurrently(self.spark, id_lookups)])
        for name in unchecked:
            self._with_foreign_ids.remove(name)
        return self.next_id

    def load(
        self,
        parsed_df: DataFrame,
        tables: Collection[str] = STAR_TABLE_NAMES,
        *,
        rewrite_dimensions: bool = False,
        keep_dropped: bool = True,
        supersede: bool = False,
        strict: bool = False,
        further_writes: Collection[Callable[[], None]] = (),
    ) -> LoadCounts:
        """Load parsed records with string fields into each of `tables` and save the rejects.

        By default, only changed dimension rows are written and they are merged on read. The load
        then reads only store and supplier names and ids from the star schema. `rewrite_dimensions`
        rewrites each dimension in full instead, which suits large, infrequent loads.

        `supersede` also rewrites the dimensions, and treats the records as newer than all existing
        rows regardless of timestamps. With `strict`, any record that would be quarantined raises
        `ConstraintError` before any table is written. `further_writes` run concurrently with the
        table writes, so they never run for a rejected load.
        """
        with scratch_scope():
            staged = stage_records(parsed_df, tables, self.first_new_id(tables))
            if strict:
                staged.refuse_if_quarantined(self.warehouse)
            upsert = self._append_changes
            if rewrite_dimensions or supersede:
                upsert = partial(self._rewrite, supersede=supersede)
            upserts = {
                dimension: partial(upsert, dimension, staged.records)
                for dimension in DIMENSIONS
                if dimension.table in tables
            }

            def load_named_dims_then_facts() -> None:
                run_concurrently(
                    self.spark, [fn for d, fn in upserts.items() if d.keyed_by_name]
                )
                if staged.counts.facts:
                    self._append_facts(staged.records)

            writes = [
                load_named_dims_then_facts,
                *[fn for d, fn in upserts.items() if not d.keyed_by_name],
            ]
            writes.append(partial(staged.save_quarantined, self.warehouse))
            if keep_dropped:
                writes.append(partial(staged.save_dropped, self.warehouse))
            run_concurrently(self.spark, [*writes, *further_writes])
        self.next_id = staged.next_id
        return staged.counts

    def compact_dimensions(self) -> None:
        """Compact the changes appended by streaming micro-batches into one folder per dimension."""
        tables = [STAR_TABLES[dimension.table] for dimension in DIMENSIONS]
        run_concurrently(
            self.spark, [partial(self.warehouse.compact, table) for table in tables]
        )

    def verify_keys(self) -> None:
        """Raise `DuplicateKeyError` unless all ids and all store and supplier names are unique."""
        duplicates = (
            count_duplicate_keys(self.tables()).filter("surplus_rows > 0").collect()
        )
        if duplicates:
            raise DuplicateKeyError(
                f"keys that are not unique: {list(map(tuple, duplicates))}"
            )

    @property
    def _with_foreign_ids(self) -> list[str]:
        """Tables with externally generated ids whose maximum id has not been looked up yet."""
        return self.warehouse.properties.setdefault("foreign_ids", [])

    def _append_changes(self, dimension: Dimension, records: DataFrame) -> None:
        changes = fold(to_dimension_rows(records, dimension), dimension)
        self.warehouse.append(STAR_TABLES[dimension.table], changes)

    def _rewrite(
        self, dimension: Dimension, records: DataFrame, supersede: bool
    ) -> None:
        table = STAR_TABLES[dimension.table]
        existing = self.warehouse.read(table)
        updates = to_dimension_rows(records, dimension)
        rows = updates.unionByName(
            clear_positions(existing, dimension) if supersede else existing
        )
        self.warehouse.replace(table, fold(rows, dimension))

    def _append_facts(self, records: DataFrame) -> None:
        sales = select_valid_sales(records, "record_no AS sale_id", *NAME_FIELDS)
        self.warehouse.append(FACTS, self.with_name_ids(sales))


def open_star(spark: SparkSession, data_dir: str, target: str | None) -> Star:
    """Open the star schema at `target` (scratch storage if unset), seeded from `data_dir`.

    Tables already in the target take precedence, so jobs sharing a target build on each other.
    """
    star = Star(open_target(spark, target))
    star.start_from(data_dir)
    return star
