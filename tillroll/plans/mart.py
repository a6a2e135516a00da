"""A wide sales table: every order line with its order, customer, product, category and
supplier, stored by order month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions import line_revenue
from tillroll.operators import tasks_for, unique_lines_by_order
from tillroll.sources import Tables

COLUMNS = [
    "order_detail_id", "order_id", "order_date", "customer_id", "customer_name", "product_id", "product_name", "category_id",
    "category_name", "supplier_id", "supplier_name", "quantity", "price_at_purchase", "line_revenue",
]


def wide_lines(t: Tables, lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """``lines``, each once, with what their keys find; NULL where they find nothing."""
    products = (
        t.products.select("product_id", "product_name", "category_id", "supplier_id")
        .join(t.categories, "category_id", "left")
        .join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id", "left")
    )
    # Names join the orders, of which there are fewer than lines.
    orders = t.shop_orders.select("order_id", "order_date", "customer_id").join(
        t.customers.select("customer_id", F.col("name").alias("customer_name")), "customer_id", "left"
    )
    return (
        unique_lines_by_order(lines, tasks)
        .join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .withColumn("line_revenue", line_revenue())
        .select(*COLUMNS)
    )


def _write(rows: DataFrame, path: str, mode: str) -> None:
    """Write rows to the folders of their months. A small month is one file, a large one is
    split into files of a usual size."""
    by_month = rows.withColumn("order_month", F.date_format("order_date", "yyyy-MM")).hint("rebalance", F.col("order_month"))
    by_month.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("order_month").parquet(path)


def create_sales_mart(t: Tables, lines: DataFrame, path: str) -> None:
    """Store the wide table of ``lines`` in the new folder ``path``."""
    _write(wide_lines(t, lines, tasks_for(lines)), path, "error")


def refresh_sales_mart(t: Tables, lines: DataFrame, path: str) -> None:
    """Add those of ``lines`` that the table lacks. Only the months that gain lines get
    new files; lines already stored are skipped, so a repeated refresh changes nothing."""
    stored = read_sales_mart(t, path).select("order_detail_id")
    _write(wide_lines(t, lines.join(stored, "order_detail_id", "left_anti")), path, "append")


def renamed(before: DataFrame, after: DataFrame, key: str, name: str) -> DataFrame:
    """(key, new_name) where two extracts of a table differ in ``name``, NULL included. A key
    that is new in the later extract had no name before."""
    pairs = after.select(key, F.col(name).alias("new_name")).join(before.select(key, F.col(name).alias("old_name")), key, "left")
    return pairs.where(~F.col("old_name").eqNullSafe(F.col("new_name"))).drop("old_name")


def refresh_changed_names(t: Tables, later: Tables, path: str) -> list[str | None]:
    """Carry names that differ in the ``later`` extracts of customers, products and suppliers
    over to the stored table, and return the order months that were rewritten (None: without
    a date). Only months that hold a changed name are; a repeated refresh rewrites none.

    A month's new files replace the old ones once all are written. After a run that was
    stopped while it replaced them, create the table anew."""
    changes = {
        "customer": renamed(t.customers, later.customers, "customer_id", "name"),
        "product": renamed(t.products, later.products, "product_id", "product_name"),
        "supplier": renamed(t.suppliers, later.suppliers, "supplier_id", "supplier_name"),
    }
    rows = _stored(t, path)
    stale = F.lit(False)
    for change in changes.values():
        # Once they are stored, Spark knows that a few names are few, and the wide rows stay where they are.
        change.persist().count()
    for who, change in changes.items():
        known = change.select(f"{who}_id", F.lit(True).alias(f"{who}_changed"), F.col("new_name").alias(f"new_{who}"))
        rows = rows.join(known, f"{who}_id", "left")
        stale = stale | (F.col(f"{who}_changed") & ~F.col(f"{who}_name").eqNullSafe(F.col(f"new_{who}")))
    # One row for each month comes to the driver.
    month = F.date_format("order_date", "yyyy-MM")
    months = [row[0] for row in rows.where(stale).select(month).distinct().collect()]
    if months:
        named = {f"{who}_name": F.when(F.col(f"{who}_changed"), F.col(f"new_{who}")).otherwise(F.col(f"{who}_name")) for who in changes}
        held = F.coalesce(F.col("order_month"), F.lit("")).isin([m or "" for m in months])
        _write(rows.where(held).withColumns(named).select(*COLUMNS), path, "overwrite")
    for change in changes.values():
        change.unpersist()
    return sorted(months, key=lambda m: m or "")


def read_sales_mart(t: Tables, path: str) -> DataFrame:
    return _stored(t, path).select(*COLUMNS)


def _stored(t: Tables, path: str) -> DataFrame:
    """With ``order_month``, by which reads skip whole folders."""
    schema = wide_lines(t, t.orderdetails).schema.add("order_month", StringType())
    return t.orderdetails.sparkSession.read.schema(schema).parquet(path)


# Reference SQL (DuckDB) for the stored table after names were refreshed.
REFRESHED_NAMES_SQL = """
WITH lines AS (SELECT DISTINCT ON (order_detail_id) * FROM orderdetails)
SELECT l.order_detail_id, l.order_id, o.order_date, o.customer_id,
       CASE WHEN cl.customer_id IS NULL THEN c.name ELSE cl.name END AS customer_name,
       l.product_id, CASE WHEN pl.product_id IS NULL THEN p.product_name ELSE pl.product_name END AS product_name,
       p.category_id, g.category_name, p.supplier_id,
       CASE WHEN sl.supplier_id IS NULL THEN s.supplier_name ELSE sl.supplier_name END AS supplier_name,
       l.quantity, l.price_at_purchase, l.quantity * l.price_at_purchase AS line_revenue
FROM lines l
LEFT JOIN shop_orders o ON l.order_id = o.order_id
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN customers_later cl ON o.customer_id = cl.customer_id
LEFT JOIN products p ON l.product_id = p.product_id
LEFT JOIN products_later pl ON l.product_id = pl.product_id
LEFT JOIN categories g ON p.category_id = g.category_id
LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id
LEFT JOIN suppliers_later sl ON p.supplier_id = sl.supplier_id
"""
