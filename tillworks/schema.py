"""Schemas and constraints for the shop database, its feeds and the product listings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition. For a foreign key, ``parent`` is the referenced table, whose key has the same name."""

    name: str
    declared_type: DataType
    required: bool = False
    unique: bool = False
    default: bool | int | None = None
    parent: str | None = None

    @property
    def data_type(self) -> DataType:
        """The DataFrame column type, with ``VarcharType`` mapped to ``StringType``."""
        return (
            StringType()
            if isinstance(self.declared_type, VarcharType)
            else self.declared_type
        )

    @property
    def is_id(self) -> bool:
        """Whether this is an ID column. In insert batches, IDs are numeric and other columns are string literals."""
        return isinstance(self.declared_type, LongType)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first column is the primary key."""

    name: str
    columns: tuple[ColumnSpec, ...]

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.columns if column.required]

    @property
    def unique(self) -> list[str]:
        return [column.name for column in self.columns if column.unique]

    @property
    def foreign_keys(self) -> dict[str, str]:
        """A mapping from each foreign key column to its parent table."""
        return {column.name: column.parent for column in self.columns if column.parent}

    @property
    def schema(self) -> StructType:
        return _build_schema(
            **{column.name: column.data_type for column in self.columns}
        )

    @property
    def incoming_schema(self) -> StructType:
        """The schema of an unvalidated insert batch: row ID (arrival order), batch ID and raw column values."""
        raw_types = {
            column.name: LongType() if column.is_id else StringType()
            for column in self.columns
        }
        return _build_schema(row_id=LongType(), batch_id=LongType(), **raw_types)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _primary_key(name: str) -> ColumnSpec:
    return ColumnSpec(name, LongType(), required=True, unique=True)


CUSTOMERS = TableSpec(
    "customers",
    (
        _primary_key("customer_id"),
        ColumnSpec("first_name", VarcharType(50), required=True),
        ColumnSpec("last_name", VarcharType(50), required=True),
        ColumnSpec("email", VarcharType(100), required=True, unique=True),
        ColumnSpec("city", VarcharType(50), required=True),
        ColumnSpec("state", VarcharType(50), required=True),
        ColumnSpec("join_date", DateType(), required=True),
        ColumnSpec("is_premium", BooleanType(), default=False),
    ),
)

PRODUCTS = TableSpec(
    "products",
    (
        _primary_key("product_id"),
        ColumnSpec("product_name", VarcharType(100)),
        ColumnSpec("category", VarcharType(50)),
        ColumnSpec("brand", VarcharType(50)),
        ColumnSpec("unit_price", DecimalType(10, 2)),
        ColumnSpec("stock_qty", IntegerType()),
    ),
)

ORDERS = TableSpec(
    "orders",
    (
        _primary_key("order_id"),
        ColumnSpec("customer_id", LongType(), parent="customers"),
        ColumnSpec("order_date", DateType()),
        ColumnSpec("status", VarcharType(20)),
        ColumnSpec("total_amount", DecimalType(12, 2)),
    ),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        _primary_key("item_id"),
        ColumnSpec("order_id", LongType(), parent="orders"),
        ColumnSpec("product_id", LongType(), parent="products"),
        ColumnSpec("quantity", IntegerType()),
        ColumnSpec("unit_price", DecimalType(10, 2)),
        ColumnSpec("discount_pct", DecimalType(5, 2)),
    ),
)

# In dependency order: parent tables precede their children.
SHOP_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

# Each order feed message is a full snapshot of the order after a change.
ORDER_UPDATES = _build_schema(
    update_id=LongType(),
    **{column.name: column.data_type for column in ORDERS.columns},
    changed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
)

LISTINGS = _build_schema(
    listing_code=StringType(),
    image_count=LongType(),
    title=StringType(),
    category=StringType(),
    seller=StringType(),
    model_no=StringType(),
    rating=DoubleType(),
    ratings_count=LongType(),
    initial_price=DoubleType(),
    final_price=StringType(),
    in_stock=BooleanType(),
    sizes=StringType(),
    listed_on=StringType(),
    description=StringType(),
    shipping_fee=DoubleType(),
)

# Cleaning may impute any numeric column with its mean, so all numeric columns are doubles.
CLEANED_LISTINGS = _build_schema(
    **{
        field.name: (
            DoubleType() if isinstance(field.dataType, LongType) else field.dataType
        )
        for field in LISTINGS
    },
    total_amount=DoubleType(),
)

# Raw CSV records stored one per row, with their position in the file.
CSV_RECORDS = _build_schema(record_no=LongType(), record_text=StringType())
