"""Profiles of the raw tables and the merge of customers who registered more than once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import cents, from_cents, normalized_text
from tillroll.operators.foreign_keys import parent_keys
from tillroll.schema import SPECS
from tillroll.sources import Tables


def profile_tables(frames: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column: table_name, column_name, row_count, null_count,
    distinct_count, orphan_count (rows whose value names no parent; NULL for columns
    that are no foreign key), min_value and max_value as text.

    Each column is read by itself and reduced to its distinct values with their counts,
    so frequent values shrink before they are shuffled or looked up in a parent."""
    profiles = []
    for name, df in frames.items():
        parents = {fk.column: fk for fk in SPECS[name].foreign_keys}
        for column in SPECS[name].raw_columns:
            values = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
            orphans = F.lit(None).cast("bigint")
            if column in parents:
                keys = parent_keys(frames[parents[column].parent], parents[column]).distinct()
                values = values.join(keys, F.col("value") == F.col("_parent_key"), "left")
                orphans = F.coalesce(F.sum(F.when(F.expr("value IS NOT NULL AND _parent_key IS NULL"), F.col("n"))), F.lit(0))
            profiles.append(
                values.agg(
                    F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                    F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                    F.count("value").alias("distinct_count"),
                    orphans.alias("orphan_count"),
                    F.min("value").cast("string").alias("min_value"),
                    F.max("value").cast("string").alias("max_value"),
                ).select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "*")
            )
    return reduce(DataFrame.unionAll, profiles)


def merge_duplicate_customers(t: Tables, out: str) -> DataFrame:
    """Merge customers who share an email (white space around it and case ignored) into
    the record with the lowest id, and move their orders to it.

    Writes three new tables under ``out``: ``customer_ids`` (customer_id, kept_id),
    ``shop_orders`` with the kept ids, and ``customers``, which is returned: one row per
    person with the first known value of each contact column, record_count, order_count
    and total_spending. Orders of unknown customers keep their ids."""
    spark = t.customers.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    keyed = t.customers.select("customer_id", F.nullif(normalized_text("email"), F.lit("")).alias("address"))
    known = keyed.where("address IS NOT NULL")
    first = known.groupBy("address").agg(F.min("customer_id").alias("kept_id"))
    alone = keyed.where("address IS NULL").select("customer_id", F.col("customer_id").alias("kept_id"))
    ids = stored(known.join(first, "address").select("customer_id", "kept_id").unionAll(alone), "customer_ids")

    moved = t.shop_orders.join(ids, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_id", "customer_id"))
    orders = stored(moved.select(*t.shop_orders.columns), "shop_orders")
    spending = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), from_cents(F.sum(cents("total_amount")), 20).alias("total_spending")
    )

    def first_known(column: str):
        return F.min_by(column, F.when(F.col(column).isNotNull(), F.col("customer_id"))).alias(column)

    people = t.customers.join(ids, "customer_id").groupBy("kept_id").agg(
        *map(first_known, ("name", "email", "phone", "address")),
        F.min("registration_date").alias("registration_date"),
        F.count(F.lit(1)).alias("record_count"),
    )
    merged = people.withColumnRenamed("kept_id", "customer_id").join(spending, "customer_id", "left")
    return stored(merged.withColumn("order_count", F.coalesce("order_count", F.lit(0))).select(
        "customer_id", "name", "email", "phone", "address", "registration_date", "record_count", "order_count", "total_spending"
    ), "customers")
