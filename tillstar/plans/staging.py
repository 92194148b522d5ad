"""Stage records for a load: cast them once, assign record numbers and separate the rejects."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillstar.functions.measures import observed_count_if
from tillstar.operators.numbering import number_rows
from tillstar.operators.records import (
    DATE_FIELDS,
    is_quarantined,
    is_invalid_date,
    is_written,
    cast_records,
    violations,
)
from tillstar.operators.upsert import provenance_exprs
from tillstar.schema import FACT_TABLE, PRODUCT
from tillstar.sources.tables import DEAD_LETTERS, QUARANTINE, REJECTIONS
from tillstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ConstraintError(ValueError):
    """Raised in strict mode when records violate star schema constraints."""

    def __init__(self, violations: Mapping[str, int]):
        super().__init__(f"records that break a constraint: {violations}")
        self.violations = violations


@dataclass(frozen=True)
class LoadCounts:
    """Record counts by outcome for one load, covering only the tables it wrote."""

    records: int = 0
    dropped: int = 0
    facts: int = 0
    quarantined_facts: int = 0
    quarantined_products: int = 0
    unreadable_dates: Mapping[str, int] = field(default_factory=dict)

    @property
    def quarantined(self) -> dict[str, int]:
        """Quarantined record counts per table, omitting tables with none."""
        counts = {
            FACT_TABLE: self.quarantined_facts,
            PRODUCT.table: self.quarantined_products,
        }
        return {table: count for table, count in counts.items() if count}


@dataclass(frozen=True)
class StagedRecords:
    """Typed records in a scratch table, each with a unique `record_no`.

    Up to eight tables are loaded from these records. Each reads only the columns it needs, and the
    JSON is parsed once. `record_no` becomes the surrogate key of the record's fact row and of any
    new store or supplier it introduces.
    """

    records: DataFrame
    next_id: int
    counts: LoadCounts

    def save_dropped(self, warehouse: Warehouse) -> None:
        if self.counts.dropped:
            warehouse.append(DEAD_LETTERS, build_dead_letters(self.records))

    def save_quarantined(self, warehouse: Warehouse) -> None:
        if self.counts.quarantined:
            warehouse.append(QUARANTINE, find_rule_violations(self.records))

    def refuse_if_quarantined(self, warehouse: Warehouse) -> None:
        """If there are violations, commit them without any other pending changes, then raise."""
        if self.counts.quarantined:
            warehouse.commit_alone(REJECTIONS, find_rule_violations(self.records))
            raise ConstraintError(self.counts.quarantined)


def stage_records(
    df: DataFrame, tables: Collection[str], first_id: int = 1
) -> StagedRecords:
    """Cast the string columns needed by `tables` and write the records to scratch storage."""
    records = cast_records(df, tables)
    predicates = {"records": "true", "dropped": "NOT accepted"}
    if FACT_TABLE in tables:
        predicates.update(
            facts=is_written(FACT_TABLE), quarantined_facts=is_quarantined(FACT_TABLE)
        )
    if PRODUCT.table in tables:
        predicates.update(quarantined_products=is_quarantined(PRODUCT.table))
    date_cols = [name for name in DATE_FIELDS if name in records.columns]
    predicates.update({name: is_invalid_date(name) for name in date_cols})
    metrics = {
        name: observed_count_if(expr(predicate))
        for name, predicate in predicates.items()
    }
    staged = number_rows(records, "record_no", first_id, **metrics)
    invalid_date_counts = {name: staged.measures.pop(name) for name in date_cols}
    counts = LoadCounts(**staged.measures, unreadable_dates=invalid_date_counts)
    log.info("Staged %s", counts)
    if any(invalid_date_counts.values()):
        log.warning("Unreadable dates that became null: %s", invalid_date_counts)
    return StagedRecords(staged.rows, staged.next_number, counts)


def build_dead_letters(records: DataFrame) -> DataFrame:
    """Return one row per dropped record with its provenance, drop reason and raw payload."""
    return records.filter("NOT accepted").selectExpr(
        *provenance_exprs(records),
        "if(missing_keys IS NULL, 'not_an_object', 'missing_keys') AS reason",
        "coalesce(missing_keys, array()) AS missing_keys",
        "msg_key",
        "msg_value",
    )


def find_rule_violations(records: DataFrame) -> DataFrame:
    """Return one row per typed record and violated rule, with the record's provenance."""
    return violations(records, *provenance_exprs(records))
