"""Reading the shop's tables from a folder of Parquet files.

Every read uses the declared schema, never one inferred from the data. ``scan_table``
additionally compares the stored Parquet types with the declaration and fails on any
difference instead of converting silently.
"""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import SPECS, TABLE_NAMES, TableSpec
from tillroll.session import shared_root


class SchemaMismatch(ValueError):
    """A stored column is missing or has a type other than the declared one."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str, stored_as: str | None = None) -> DataFrame:
    """The raw extract of one table, read with its declared schema. ``stored_as`` names the
    file of another extract of the table."""
    spec = SPECS[name]
    return spark.read.schema(spec.raw_struct).parquet(table_path(root, stored_as or name))


def check_stored_types(spark: SparkSession, path: str, spec: TableSpec, optional: tuple[str, ...] = ()) -> set[str]:
    """Raise SchemaMismatch unless every declared column is stored with its declared type;
    columns named in ``optional`` may be absent. Returns the stored column names.

    The footers of all files are read; no data is scanned.
    """
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as exc:
        if "MERGE" in (getattr(exc, "getCondition", lambda: None)() or str(exc)):
            raise SchemaMismatch(f"{spec.name}: the files in {path} store a column with different types") from exc
        raise
    stored = {f.name: f.dataType for f in merged.fields}
    for field in spec.raw_struct.fields:
        if field.name not in stored and field.name in optional:
            continue
        if field.name not in stored:
            raise SchemaMismatch(f"{spec.name}.{field.name}: column is missing from {path}")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{spec.name}.{field.name}: stored as {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return set(stored)


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every stored row of one table, with declared names and types and nothing changed."""
    spec = SPECS[name]
    path = table_path(root, name)
    check_stored_types(spark, path, spec)
    return spark.read.schema(spec.raw_struct).parquet(path)


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A table registered in the catalog, checked against its declared target columns and
    types (extra columns such as arrival times are allowed and kept)."""
    df = spark.table(f"`{database}`.`{name}`")
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in SPECS[name].target_struct.fields:
        if stored.get(field.name) != field.dataType:
            raise SchemaMismatch(f"{database}.{name}.{field.name}: stored as {stored.get(field.name)}, declared {field.dataType.simpleString()}")
    return df


class Tables:
    """The bundle of seven shop tables that reports take as input.

    Tables are read lazily, so a report that touches two tables lists and reads only
    those two. Build one from a folder with ``Tables.at`` or from DataFrames with
    ``Tables.of``.
    """

    def __init__(self, spark: SparkSession | None = None, root: str | None = None, database: str | None = None, **frames):
        self._spark = spark
        self._root = root
        self._database = database
        self._frames: dict[str, DataFrame] = dict(frames)
        self._steps: dict[str, DataFrame] | None = None
        self._lock = Lock()

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark, root)

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> "Tables":
        """The tables registered in a catalog database, such as the one the rebuild job
        writes. Each is checked against its declared column types when first read."""
        return cls(spark, None, database)

    @classmethod
    def of(cls, **frames: DataFrame) -> "Tables":
        unknown = set(frames) - set(TABLE_NAMES)
        if unknown:
            raise KeyError(f"unknown tables: {sorted(unknown)}")
        return cls(None, None, **frames)

    def for_batch(self) -> "Tables":
        """The same tables for several reports, which then work out a step they share once."""
        tables = Tables(self._spark, self._root, self._database, **self._frames)
        tables._steps = {}
        return tables

    @property
    def in_batch(self) -> bool:
        return self._steps is not None

    def shared_step(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """What ``make`` gives, stored in the shared folder by the first report of a batch
        that asks for ``name``; the others wait for it."""
        with self._lock:
            if name not in self._steps:
                step = make()
                shared_root(step.sparkSession)
                self._steps[name] = step.checkpoint(eager=True)
            return self._steps[name]

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._database is not None:
                self._frames[name] = read_catalog_table(self._spark, self._database, name)
            elif self._root is None:
                raise KeyError(f"table {name} was not supplied")
            else:
                self._frames[name] = read_raw(self._spark, self._root, name)
        return self._frames[name]

    @property
    def customers(self) -> DataFrame:
        return self.get("customers")

    @property
    def suppliers(self) -> DataFrame:
        return self.get("suppliers")

    @property
    def categories(self) -> DataFrame:
        return self.get("categories")

    @property
    def products(self) -> DataFrame:
        return self.get("products")

    @property
    def shop_orders(self) -> DataFrame:
        return self.get("shop_orders")

    @property
    def orderdetails(self) -> DataFrame:
        return self.get("orderdetails")

    @property
    def payments(self) -> DataFrame:
        return self.get("payments")


# Reference SQL (DuckDB) for scan_table over products: every stored row, unchanged.
SCAN_PRODUCTS_SQL = """
SELECT product_id, product_name, category_id, price, stock_quantity, supplier_id FROM products
"""
