"""Checking raw rows against the target schema's NOT NULL and length rules.

Parquet tables enforce neither rule, so loaders run this before every write. The
check is one projection: no shuffle, and it stays in generated code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schema import SPECS, TableSpec


def reject_reason(spec: TableSpec) -> Column:
    """'null:<col>' or 'too_long:<col>' for the first failing column in column order,
    NULL for a row that conforms. Length counts Unicode characters, white space included."""
    checks: list[Column] = []
    for col in spec.columns:
        if col.required:
            checks.append(F.when(F.col(col.name).isNull(), F.lit(f"null:{col.name}")))
        if col.max_len is not None:
            checks.append(
                F.when(F.length(col.name) > col.max_len, F.lit(f"too_long:{col.name}"))
            )
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def with_reject_reason(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The input with a ``reject_reason`` column added."""
    return df.withColumn("reject_reason", reject_reason(spec))


def split_conforming(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected): kept rows unchanged; rejected rows with their reject_reason."""
    marked = with_reject_reason(df, spec)
    kept = marked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = marked.where(F.col("reject_reason").isNotNull())
    return kept, rejected


def conform_rows(frames: dict[str, DataFrame]) -> DataFrame:
    """Rejected rows of every given table: table_name, row_key, reject_reason.

    Each input row is checked as given, so repeated rows are reported repeatedly.
    """
    parts = []
    for name, df in frames.items():
        spec = SPECS[name]
        parts.append(
            with_reject_reason(df, spec)
            .where(F.col("reject_reason").isNotNull())
            .select(
                F.lit(name).alias("table_name"),
                F.col(spec.key).cast("bigint").alias("row_key"),
                "reject_reason",
            )
        )
    return reduce(DataFrame.unionAll, parts)


# Reference SQL (DuckDB) for conform_rows over the seven tables: the first failing rule
# in column order for every row that breaks one.
CONFORM_ROWS_SQL = """
SELECT * FROM (
  SELECT 'customers' AS table_name, customer_id AS row_key,
         CASE WHEN customer_id IS NULL THEN 'null:customer_id'
              WHEN name IS NULL THEN 'null:name'
              WHEN length(name) > 100 THEN 'too_long:name'
              WHEN length(email) > 100 THEN 'too_long:email'
              WHEN length(phone) > 15 THEN 'too_long:phone'
              WHEN length(address) > 255 THEN 'too_long:address' END AS reject_reason
  FROM customers
  UNION ALL
  SELECT 'suppliers', supplier_id,
         CASE WHEN supplier_id IS NULL THEN 'null:supplier_id'
              WHEN supplier_name IS NULL THEN 'null:supplier_name'
              WHEN length(supplier_name) > 100 THEN 'too_long:supplier_name'
              WHEN length(contact_email) > 100 THEN 'too_long:contact_email'
              WHEN length(contact_phone) > 15 THEN 'too_long:contact_phone'
              WHEN length(address) > 255 THEN 'too_long:address' END
  FROM suppliers
  UNION ALL
  SELECT 'categories', category_id,
         CASE WHEN category_id IS NULL THEN 'null:category_id'
              WHEN category_name IS NULL THEN 'null:category_name'
              WHEN length(category_name) > 100 THEN 'too_long:category_name' END
  FROM categories
  UNION ALL
  SELECT 'products', product_id,
         CASE WHEN product_id IS NULL THEN 'null:product_id'
              WHEN product_name IS NULL THEN 'null:product_name'
              WHEN length(product_name) > 100 THEN 'too_long:product_name' END
  FROM products
  UNION ALL
  SELECT 'shop_orders', order_id, CASE WHEN order_id IS NULL THEN 'null:order_id' END FROM shop_orders
  UNION ALL
  SELECT 'orderdetails', order_detail_id, CASE WHEN order_detail_id IS NULL THEN 'null:order_detail_id' END
  FROM orderdetails
  UNION ALL
  SELECT 'payments', payment_id,
         CASE WHEN payment_id IS NULL THEN 'null:payment_id'
              WHEN length(payment_method) > 50 THEN 'too_long:payment_method' END
  FROM payments)
WHERE reject_reason IS NOT NULL
"""
