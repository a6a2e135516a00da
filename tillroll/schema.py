"""Declared schemas of the shop's seven tables.

Each table is described once here: its columns with Spark types, which columns the
target schema requires to be filled, text length limits, the primary key, the
foreign keys and, for the two feeds, the arrival-time column. Loaders read raw files
with these schemas (never inferred) and check rows against the same rules.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    required: bool = False
    max_len: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    key: str
    foreign_keys: tuple[ForeignKey, ...] = ()
    arrival: str | None = None
    arrival_type: T.DataType = field(default_factory=T.TimestampNTZType)

    @property
    def target_columns(self) -> list[str]:
        """Columns of the typed target table (no arrival time)."""
        return [c.name for c in self.columns]

    @property
    def raw_columns(self) -> list[str]:
        """Columns of the raw extract, arrival time included."""
        return self.target_columns + ([self.arrival] if self.arrival else [])

    @property
    def target_struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def raw_struct(self) -> T.StructType:
        fields = [T.StructField(c.name, c.dtype, True) for c in self.columns]
        if self.arrival:
            fields.append(T.StructField(self.arrival, self.arrival_type, True))
        return T.StructType(fields)


def _c(name, dtype, required=False, max_len=None) -> Col:
    return Col(name, dtype, required, max_len)


L, S, D, I = T.LongType(), T.StringType(), T.DateType(), T.IntegerType()

# The target schema: keys are NOT NULL, the four name columns are NOT NULL, and text
# columns carry the VARCHAR lengths of the shop database.
CUSTOMERS = TableSpec(
    "customers",
    (
        _c("customer_id", L, True),
        _c("name", S, True, 100),
        _c("email", S, False, 100),
        _c("phone", S, False, 15),
        _c("address", S, False, 255),
        _c("registration_date", D),
    ),
    key="customer_id",
)
SUPPLIERS = TableSpec(
    "suppliers",
    (
        _c("supplier_id", L, True),
        _c("supplier_name", S, True, 100),
        _c("contact_email", S, False, 100),
        _c("contact_phone", S, False, 15),
        _c("address", S, False, 255),
    ),
    key="supplier_id",
)
CATEGORIES = TableSpec(
    "categories",
    (_c("category_id", L, True), _c("category_name", S, True, 100)),
    key="category_id",
)
PRODUCTS = TableSpec(
    "products",
    (
        _c("product_id", L, True),
        _c("product_name", S, True, 100),
        _c("category_id", L),
        _c("price", MONEY),
        _c("stock_quantity", I),
        _c("supplier_id", L),
    ),
    key="product_id",
    foreign_keys=(
        ForeignKey("category_id", "categories", "category_id"),
        ForeignKey("supplier_id", "suppliers", "supplier_id"),
    ),
)
SHOP_ORDERS = TableSpec(
    "shop_orders",
    (
        _c("order_id", L, True),
        _c("customer_id", L),
        _c("order_date", D),
        _c("total_amount", MONEY),
    ),
    key="order_id",
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
)
ORDERDETAILS = TableSpec(
    "orderdetails",
    (
        _c("order_detail_id", L, True),
        _c("order_id", L),
        _c("product_id", L),
        _c("quantity", I),
        _c("price_at_purchase", MONEY),
    ),
    key="order_detail_id",
    foreign_keys=(
        ForeignKey("order_id", "shop_orders", "order_id"),
        ForeignKey("product_id", "products", "product_id"),
    ),
    arrival="ingested_at",
)
PAYMENTS = TableSpec(
    "payments",
    (
        _c("payment_id", L, True),
        _c("order_id", L),
        _c("payment_date", D),
        _c("payment_method", S, False, 50),
        _c("amount", MONEY),
    ),
    key="payment_id",
    foreign_keys=(ForeignKey("order_id", "shop_orders", "order_id"),),
    arrival="ingested_at",
)

# The shop's own orders to its suppliers. They are analysed as delivered, not loaded.
PURCHASE_ORDERS = TableSpec(
    "purchase_orders",
    (
        _c("purchase_order_id", L, True),
        _c("supplier_id", L),
        _c("product_id", L),
        _c("units", I),
        _c("ordered_date", D),
        _c("received_date", D),
    ),
    key="purchase_order_id",
)

# Parents before children: the order in which tables are loaded.
LOAD_ORDER = (CATEGORIES, SUPPLIERS, CUSTOMERS, PRODUCTS, SHOP_ORDERS, ORDERDETAILS, PAYMENTS)
SPECS: dict[str, TableSpec] = {s.name: s for s in LOAD_ORDER}
TABLE_NAMES = tuple(SPECS)
