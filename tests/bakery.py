"""A small bakery's tables, made up for the tests: regulars and guests, orders paid in parts,
corrected or not at all, names that repeat, and a NULL in every column that may hold one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import SPECS
from tillroll.sources import Tables

SHOP = {
    "customers": """
        1 | Ada Brook  | ada@bakery.test | 555-01 | Mill Lane 2 | 2023-02-28
        2 | Ben Cole   | BEN@bakery.test |        |             | 2024-02-29
        3 | Ada Brook  |                 | 555-03 | Mill Lane 9 |
        4 | Dee Frost  | ben@bakery.test |        |             | 2021-07-01
    """,
    "suppliers": """
        1 | Northmill | sales@north.test |  |
        2 | Northmill |                  |  |
        3 | Sugarhill |                  |  | Quay 4
    """,
    "categories": """
        1 | Bread
        2 | Cakes
        3 | Cakes
        4 | Tins
    """,
    "products": """
        10 | Rye loaf  | 1  |   4.00 | 12 | 1
        11 | Rye loaf  | 1  |  10.00 | 70 | 2
        12 | Plum cake | 2  |  30.00 |    | 1
        13 | Plum cake | 3  |   4.00 | 60 | 3
        14 | Oat bar   |    |        | -2 |
        15 | Hamper    | 99 | 100.00 |  0 | 77
    """,
    "shop_orders": """
        100 | 1  | 2024-01-10 | 40.00
        101 | 1  | 2024-03-01 | 10.00
        102 | 2  | 2024-03-01 |
        103 | 2  | 2023-12-31 | 60.00
        104 | 3  |            |  4.00
        105 |    | 2024-05-05 |  8.00
        106 | 99 | 2024-05-06 |  5.00
    """,
    # Order 100 also pays 2.00 for delivery; line 3 is delivered twice.
    "orderdetails": """
        1  | 100 | 10 |  2 |   4.00 | 2024-01-10 09:00
        2  | 100 | 12 |  1 |  30.00 | 2024-01-10 09:00
        3  | 101 | 11 |  1 |  10.00 | 2024-03-01 09:00
        4  | 102 | 10 |  1 |   3.50 | 2024-03-01 10:00
        5  | 102 | 10 |  1 |   3.50 | 2024-03-01 10:00
        6  | 103 | 13 | 10 |   4.00 | 2024-01-02 09:00
        7  | 103 | 12 |  1 |  20.00 | 2024-01-02 09:00
        8  | 104 | 13 |  1 |   4.00 | 2024-04-01 09:00
        9  | 105 | 14 |    |   8.00 | 2024-05-05 09:00
        10 |     | 10 |  1 |        | 2024-05-05 09:30
        11 | 999 | 15 |  1 | 100.00 | 2024-05-05 09:40
        3  | 101 | 11 |  1 |  10.00 | 2024-03-01 09:00
    """,
    # Order 100 is paid in two parts; payment 3 is corrected a day later.
    "payments": """
        1 | 100 | 2024-01-10 | Cash      | 15.00 | 2024-01-10 12:00
        2 | 100 | 2024-01-12 | cash      | 25.00 | 2024-01-12 12:00
        3 | 101 | 2024-04-15 | PayPal    |  1.00 | 2024-04-15 12:00
        3 | 101 | 2024-04-15 | Cash      | 10.00 | 2024-04-16 12:00
        4 | 103 |            | Gift Card | 60.00 | 2024-01-02 12:00
        5 | 105 | 2024-05-05 |           |       | 2024-05-05 12:00
        6 |     | 2024-05-05 | Cash      |  2.00 | 2024-05-05 12:30
    """,
}


def parse(table: str, text: str) -> list[tuple]:
    """Rows written one to a line; nothing between two bars is NULL."""
    kinds = [(field.name, field.dataType.typeName()) for field in SPECS[table].raw_struct]
    read = {"long": int, "integer": int, "string": str, "decimal": Decimal, "date": dt.date.fromisoformat, "timestamp_ntz": dt.datetime.fromisoformat}
    rows = []
    for line in filter(str.strip, text.splitlines()):
        cells = [cell.strip() for cell in line.split("|")]
        rows.append(tuple(read[kind](cell) if cell else None for (_, kind), cell in zip(kinds, cells, strict=True)))
    return rows


def bakery() -> dict[str, list[tuple]]:
    return {table: parse(table, text) for table, text in SHOP.items()}


def frames(spark: SparkSession, rows: dict[str, list[tuple]]) -> dict[str, DataFrame]:
    return {table: spark.createDataFrame(own, SPECS[table].raw_struct) for table, own in rows.items()}


def tables(spark: SparkSession, rows: dict[str, list[tuple]] | None = None, **texts: str) -> Tables:
    """The bakery, other rows, or a shop that holds only the rows written out in ``texts``."""
    if texts:
        rows = {table: parse(table, texts.get(table, "")) for table in SHOP}
    return Tables.of(**frames(spark, rows or bakery()))
