"""Definitions of the sale record and the star schema it is loaded into.

The dimensions are declared once. The 49 fields of the wide record, their types and the required
message keys are all derived from those declarations.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]
"""Column names mapped to their SQL types, in table order."""

MONEY = "decimal(22,2)"
"""The SQL type used for all sums of sale totals."""


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table and its mapping to source record fields.

    Attributes:
        name: Singular name, also the prefix of its record fields.
        attributes: All columns except the id.
        keyed_by_name: Whether the exact name is the natural key. If so, source records have no id
            for this dimension, and each name is assigned a permanent surrogate key.
        frozen: Attributes that keep their first value (SCD type 0). All others are overwritten
            by the latest record (SCD type 1).
        field_names: Overrides for record fields that differ from the prefixed column name.
    """

    name: str
    attributes: Columns
    keyed_by_name: bool = False
    frozen: tuple[str, ...] = ()
    field_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def id(self) -> str:
        return f"{self.name}_id"

    @property
    def key(self) -> str:
        """The merge key column for upserts."""
        return "name" if self.keyed_by_name else self.id

    @property
    def columns(self) -> dict[str, str]:
        return {self.id: "bigint", **self.attributes}

    @property
    def refreshed(self) -> list[str]:
        """The attributes that an upsert overwrites."""
        return [
            name
            for name in self.attributes
            if name != self.key and name not in self.frozen
        ]

    @property
    def fields(self) -> dict[str, str]:
        """The source field name for each column that is populated from records."""
        id_field = {} if self.keyed_by_name else {self.id: f"sale_{self.id}"}
        attribute_fields = {
            column: f"{self.name}_{column}" for column in self.attributes
        }
        return {**id_field, **attribute_fields, **self.field_names}

    @property
    def key_field(self) -> str:
        return self.fields[self.key]


CUSTOMER = Dimension(
    "customer",
    {
        **_string_columns("first_name", "last_name"),
        "age": "int",
        **_string_columns(
            "email", "country", "postal_code", "pet_type", "pet_name", "pet_breed"
        ),
    },
)
SELLER = Dimension(
    "seller",
    _string_columns("first_name", "last_name", "email", "country", "postal_code"),
)
PRODUCT = Dimension(
    "product",
    {
        **_string_columns("name", "category"),
        "price": "decimal(10,2)",
        "stock_quantity": "int",
        "weight": "decimal(5,2)",
        **_string_columns("color", "size", "brand", "material", "description"),
        "rating": "decimal(3,1)",
        "reviews": "int",
        "release_date": "date",
        "expiry_date": "date",
    },
    frozen=("color", "size", "material", "reviews", "release_date", "expiry_date"),
    field_names={"stock_quantity": "product_quantity"},
)
STORE = Dimension(
    "store",
    _string_columns("name", "location", "city", "state", "country", "phone", "email"),
    keyed_by_name=True,
)
SUPPLIER = Dimension(
    "supplier",
    _string_columns("name", "contact", "email", "phone", "address", "city", "country"),
    keyed_by_name=True,
)
DIMENSIONS = (CUSTOMER, SELLER, PRODUCT, STORE, SUPPLIER)
NAMED_DIMENSIONS = tuple(
    dimension for dimension in DIMENSIONS if dimension.keyed_by_name
)
NAME_FIELDS = tuple(dimension.key_field for dimension in NAMED_DIMENSIONS)

FACT_TABLE = "fact_sales"
FACT_COLUMNS = {
    "sale_id": "bigint",
    "source_sale_id": "bigint",
    "sale_date": "date",
    **{dimension.id: "bigint" for dimension in DIMENSIONS},
    "quantity": "int",
    "total_price": "decimal(12,2)",
}
SALE_FIELDS = {
    "source_sale_id": "id",
    "sale_date": "sale_date",
    "customer_id": "sale_customer_id",
    "seller_id": "sale_seller_id",
    "product_id": "sale_product_id",
    "quantity": "sale_quantity",
    "total_price": "sale_total_price",
}
"""Fact columns mapped to their source fields. Sales that match on all of them are duplicates."""

STAR_COLUMNS = {**{d.table: d.columns for d in DIMENSIONS}, FACT_TABLE: FACT_COLUMNS}
STAR_TABLE_NAMES = tuple(STAR_COLUMNS)
PRIMARY_KEYS = {**{d.table: d.id for d in DIMENSIONS}, FACT_TABLE: "sale_id"}
NOT_NULL_COLUMNS = (
    "first_name",
    "last_name",
    "name",
    "sale_date",
    "quantity",
    "total_price",
)
NON_NEGATIVE_COLUMNS = ("quantity", "total_price")
"""These constraints apply by column name to every table in the star schema."""

RECORD_FIELDS = {
    "id": "bigint",
    "sale_date": "date",
    "sale_quantity": "int",
    "sale_total_price": "decimal(12,2)",
    **{
        name: d.columns[column] for d in DIMENSIONS for column, name in d.fields.items()
    },
}
"""The 49 fields of a sale record, mapped to their SQL types in the star schema."""

TABLE_FIELDS = {
    **{dimension.table: tuple(dimension.fields.values()) for dimension in DIMENSIONS},
    FACT_TABLE: (*SALE_FIELDS.values(), *NAME_FIELDS),
}
"""The source record fields for each star schema table."""

GROUP_IDS = {
    name: dimension.key_field
    for dimension in DIMENSIONS
    if not dimension.keyed_by_name
    for name in dimension.fields.values()
    if name != dimension.key_field
}
"""Each field of an optional group, mapped to the id field whose presence enables the group."""

SOURCE_FILE_KEY = "_source_file"
SENT_AT_KEY = "_timestamp"

MESSAGE_ID = {"msg_partition": "int", "msg_offset": "bigint"}
MESSAGE_ORDER = {"msg_ts": "timestamp_ntz", **MESSAGE_ID}
FILE_ORDER = {"source_file": "string", "row_no": "bigint"}
MESSAGE_COLUMNS = {**MESSAGE_ORDER, **_string_columns("msg_key", "msg_value")}

RAW_COLUMNS = {
    "export_files": _string_columns("file_name", "content"),
    "export_rows": {**FILE_ORDER, **_string_columns(*RECORD_FIELDS)},
    "sale_messages": MESSAGE_COLUMNS,
}
