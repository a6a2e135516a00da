"""Foreign-key checks as joins.

A child row passes when its foreign key is NULL or names a parent key. The check is a
left-anti join per foreign key; with adaptive execution on, Spark broadcasts a small
parent at run time and splits a hot child key (such as one very popular product)
across tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.schema import SPECS, ForeignKey


def parent_keys(parent: DataFrame, fk: ForeignKey) -> DataFrame:
    return parent.select(F.col(fk.parent_key).alias("_parent_key")).where("_parent_key IS NOT NULL")


def orphans(child: DataFrame, fk: ForeignKey, parent: DataFrame) -> DataFrame:
    """Child rows whose non-NULL ``fk.column`` names no parent row."""
    keys = parent_keys(parent, fk)
    return child.where(F.col(fk.column).isNotNull()).join(
        keys, F.col(fk.column) == F.col("_parent_key"), "left_anti"
    )


def split_by_foreign_keys(
    child: DataFrame, table: str, parents: dict[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) for every foreign key of ``table`` against the given parents.

    Rejected rows carry ``reject_reason = 'orphan:<column>'`` for the first failing key.
    Parent keys are unique, so the left joins never multiply child rows.
    """
    spec = SPECS[table]
    marked = child
    flags = []
    for i, fk in enumerate(spec.foreign_keys):
        keys = parent_keys(parents[fk.parent], fk).withColumn(f"_found{i}", F.lit(True))
        marked = marked.join(keys, F.col(fk.column) == F.col("_parent_key"), "left").drop(
            "_parent_key"
        )
        flags.append(
            F.when(
                F.col(fk.column).isNotNull() & F.col(f"_found{i}").isNull(),
                F.lit(f"orphan:{fk.column}"),
            )
        )
    reason = F.coalesce(*flags) if flags else F.lit(None).cast("string")
    marked = marked.withColumn("reject_reason", reason).drop(
        *[f"_found{i}" for i in range(len(spec.foreign_keys))]
    )
    kept = marked.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = marked.where(F.col("reject_reason").isNotNull())
    return kept, rejected


def enforce_foreign_keys(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per child row and failing foreign key column:
    table_name, row_key, fk_column, missing_value.

    Parents are taken as given, whatever their other values."""
    parts = []
    for name, df in frames.items():
        spec = SPECS[name]
        for fk in spec.foreign_keys:
            if fk.parent not in frames:
                continue
            parts.append(
                orphans(df, fk, frames[fk.parent]).select(
                    F.lit(name).alias("table_name"),
                    F.col(spec.key).cast("bigint").alias("row_key"),
                    F.lit(fk.column).alias("fk_column"),
                    F.col(fk.column).cast("bigint").alias("missing_value"),
                )
            )
    return reduce(DataFrame.unionAll, parts)


# Reference SQL (DuckDB) for enforce_foreign_keys over the seven tables as given.
ENFORCE_FOREIGN_KEYS_SQL = """
SELECT 'products' AS table_name, product_id AS row_key, 'category_id' AS fk_column, category_id AS missing_value
FROM products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories)
UNION ALL
SELECT 'products', product_id, 'supplier_id', supplier_id
FROM products WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers)
UNION ALL
SELECT 'shop_orders', order_id, 'customer_id', customer_id
FROM shop_orders WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL
SELECT 'orderdetails', order_detail_id, 'order_id', order_id
FROM orderdetails WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
UNION ALL
SELECT 'orderdetails', order_detail_id, 'product_id', product_id
FROM orderdetails WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)
UNION ALL
SELECT 'payments', payment_id, 'order_id', order_id
FROM payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders)
"""
