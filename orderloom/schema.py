"""Table definitions. Readers, writers, catalog DDL and quality checks all derive from these."""

from __future__ import annotations

from dataclasses import dataclass, replace

from orderloom.functions.sql import NET_AMOUNT, literal

ORDER_NO = "external_order_no"
DECIMAL = "decimal(18,4)"
DEFAULT_CURRENCY = literal("EUR")
DEFAULT_UOM = literal("EA")
NOW = "current_timestamp()"


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` is the SQL expression used when a write omits the column.

    A ``computed`` column is stored by the warehouse but is absent from exports.
    """

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: str = "NULL"
    computed: bool = False
    csv_name: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A column that references the surrogate key of ``target`` in the given role."""

    role: str
    column: str
    target: Table


@dataclass(frozen=True)
class Table:
    """A table definition: its layer, columns and key constraints."""

    name: str
    layer: str
    fields: tuple[Field, ...]
    natural_key: tuple[str, ...] = ()
    id_column: str | None = None
    foreign_keys: tuple[ForeignKey, ...] = ()
    csv_name: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def csv_columns(self) -> list[str]:
        return [field.csv_name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def id_owners(self) -> dict[str, Table]:
        """Mapping from each surrogate or foreign key column to the table that owns its ids."""
        primary_key_owner = {self.id_column: self} if self.id_column else {}
        return primary_key_owner | {key.column: key.target for key in self.foreign_keys}

    @property
    def declared(self) -> Table:
        """The base definition of this warehouse table, without any extra columns."""
        return next(table for table in WAREHOUSE_TABLES if table.name == self.name)

    def extended(self, *fields: Field) -> Table:
        """Return a definition of the same stored table with additional columns."""
        return replace(self, fields=self.fields + fields)

    def as_exported(self) -> Table:
        """Return the table definition without its computed columns."""
        return replace(
            self, fields=tuple(field for field in self.fields if not field.computed)
        )


EDI_FILES = Table(
    "edi_files",
    "inbox",
    (
        Field("file_name", "string", required=True),
        Field("sender", "string"),
        Field("received_at", "timestamp", required=True),
        Field("file_bytes", "binary", required=True),
    ),
    natural_key=("file_name",),
)

CSV_FILES = Table(
    "csv_files",
    "inbox",
    (
        Field("folder", "string", required=True),
        Field("file_name", "string", required=True),
        Field("file_text", "string", required=True),
    ),
    natural_key=("folder", "file_name"),
)

UPSERT_CALLS = Table(
    "upsert_calls",
    "inbox",
    (
        Field("call_id", "bigint", required=True),
        Field("called_at", "timestamp", required=True),
        Field("entity", "string", required=True),
        Field("entity_code", "string"),
        Field("entity_name", "string"),
        Field("city", "string"),
        Field("country", "string"),
        Field("uom", "string"),
        Field("list_price", DECIMAL),
    ),
    natural_key=("call_id",),
)

STG_ORDER_HEADER = Table(
    "stg_order_header",
    "stg",
    (
        Field(
            ORDER_NO, "string", required=True, max_length=64, csv_name="ExternalOrderNo"
        ),
        Field("order_date", "date", required=True, csv_name="OrderDate"),
        Field(
            "buyer_code", "string", required=True, max_length=50, csv_name="BuyerCode"
        ),
        Field("supplier_code", "string", max_length=50, csv_name="SupplierCode"),
        Field("currency", "string", max_length=3, csv_name="Currency"),
    ),
    natural_key=(ORDER_NO,),
    csv_name="OrderHeader.csv",
)

STG_ORDER_LINE = Table(
    "stg_order_line",
    "stg",
    (
        Field(
            ORDER_NO, "string", required=True, max_length=64, csv_name="ExternalOrderNo"
        ),
        Field("line_no", "int", required=True, csv_name="LineNo"),
        Field("sku", "string", required=True, max_length=64, csv_name="SKU"),
        Field("quantity", DECIMAL, required=True, csv_name="Quantity"),
        Field("unit_price", DECIMAL, csv_name="UnitPrice"),
    ),
    natural_key=(ORDER_NO, "line_no"),
    csv_name="OrderLine.csv",
)

STG_CUSTOMER = Table(
    "stg_customer",
    "stg",
    (
        Field(
            "customer_code",
            "string",
            required=True,
            max_length=50,
            csv_name="CustomerCode",
        ),
        Field(
            "customer_name",
            "string",
            required=True,
            max_length=200,
            csv_name="CustomerName",
        ),
        Field("city", "string", max_length=100, csv_name="City"),
        Field("country", "string", max_length=2, csv_name="Country"),
    ),
    natural_key=("customer_code",),
    csv_name="Customer.csv",
)

STG_PRODUCT = Table(
    "stg_product",
    "stg",
    (
        Field("sku", "string", required=True, max_length=64, csv_name="SKU"),
        Field(
            "product_name",
            "string",
            required=True,
            max_length=200,
            csv_name="ProductName",
        ),
        Field("uom", "string", max_length=16, csv_name="UoM"),
        Field("list_price", DECIMAL, csv_name="ListPrice"),
    ),
    natural_key=("sku",),
    csv_name="Product.csv",
)

CORE_CUSTOMER = Table(
    "core_customer",
    "core",
    (
        Field("customer_id", "bigint", required=True),
        Field("customer_code", "string", required=True, max_length=50),
        Field("customer_name", "string", required=True, max_length=200),
        Field("city", "string", max_length=100),
        Field("country", "string", max_length=2),
        Field("created_at", "timestamp", required=True, default=NOW),
        Field("updated_at", "timestamp"),
    ),
    natural_key=("customer_code",),
    id_column="customer_id",
)

CORE_PRODUCT = Table(
    "core_product",
    "core",
    (
        Field("product_id", "bigint", required=True),
        Field("sku", "string", required=True, max_length=64),
        Field("product_name", "string", required=True, max_length=200),
        Field("uom", "string", required=True, max_length=16, default=DEFAULT_UOM),
        Field("list_price", DECIMAL),
        Field("created_at", "timestamp", required=True, default=NOW),
        Field("updated_at", "timestamp"),
    ),
    natural_key=("sku",),
    id_column="product_id",
)

CORE_ORDER = Table(
    "core_order",
    "core",
    (
        Field("order_id", "bigint", required=True),
        Field(ORDER_NO, "string", required=True, max_length=64),
        Field("order_date", "date", required=True),
        Field("buyer_id", "bigint", required=True),
        Field("supplier_id", "bigint"),
        Field("currency", "string", max_length=3, default=DEFAULT_CURRENCY),
        Field(
            "status",
            "string",
            required=True,
            max_length=32,
            default=literal("RECEIVED"),
        ),
        Field("created_at", "timestamp", required=True, default=NOW),
    ),
    natural_key=(ORDER_NO,),
    id_column="order_id",
    foreign_keys=(
        ForeignKey("buyer", "buyer_id", CORE_CUSTOMER),
        ForeignKey("supplier", "supplier_id", CORE_CUSTOMER),
    ),
)

CORE_ORDER_LINE = Table(
    "core_order_line",
    "core",
    (
        Field("order_line_id", "bigint", required=True),
        Field("order_id", "bigint", required=True),
        Field("line_no", "int", required=True),
        Field("product_id", "bigint", required=True),
        Field("quantity", DECIMAL, required=True),
        Field("unit_price", DECIMAL),
        Field("net_amount", "decimal(32,2)", default=NET_AMOUNT, computed=True),
    ),
    natural_key=("order_id", "line_no"),
    id_column="order_line_id",
    foreign_keys=(
        ForeignKey("order", "order_id", CORE_ORDER),
        ForeignKey("product", "product_id", CORE_PRODUCT),
    ),
)

RUN_LOG = Table(
    "run_log",
    "log",
    (
        Field("run_id", "bigint", required=True),
        Field("started_at", "timestamp", required=True),
        Field("finished_at", "timestamp"),
        Field("status", "string", required=True, max_length=20),
        Field("message", "string", max_length=4000),
    ),
    id_column="run_id",
)

# Streamed rows also store their source file, and backfilled orders their run day. Jobs that
# rewrite orders or lines use these extended definitions to preserve both.
SOURCE_FILE_FIELDS = (Field("received_at", "timestamp"), Field("file_name", "string"))
STORED_ORDER = CORE_ORDER.extended(*SOURCE_FILE_FIELDS, Field("run_day", "date"))
STORED_LINE = CORE_ORDER_LINE.extended(*SOURCE_FILE_FIELDS)

STAGING_TABLES = (STG_ORDER_HEADER, STG_ORDER_LINE, STG_CUSTOMER, STG_PRODUCT)
CORE_TABLES = (CORE_CUSTOMER, CORE_PRODUCT, CORE_ORDER, CORE_ORDER_LINE)
WAREHOUSE_TABLES = (*STAGING_TABLES, *CORE_TABLES, RUN_LOG)


@dataclass(frozen=True)
class Dimension:
    """A customer or product dimension: its tables and its code, name and attribute columns."""

    entity: str
    table: Table
    staging: Table
    code: str
    name: str
    attributes: tuple[str, ...]


CUSTOMERS = Dimension(
    "customer",
    CORE_CUSTOMER,
    STG_CUSTOMER,
    "customer_code",
    "customer_name",
    ("city", "country"),
)
PRODUCTS = Dimension(
    "product", CORE_PRODUCT, STG_PRODUCT, "sku", "product_name", ("uom", "list_price")
)
