"""Receivables, deliveries, table profiles, merged customers, the sales table and what held
at a point in time, on the bakery's tables and against answers worked out by hand."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D

from tillroll.plans import history, mart, payments, quality
from tillroll.schema import PURCHASE_ORDERS
from tillroll.sources import Tables, versioned

from bakery import bakery, frames, tables


def test_receivables_by_age(spark):
    found = {r[0]: tuple(r)[1:] for r in payments.receivables_aging(tables(spark), "2024-05-31").collect()}
    zero = D("0.00")
    # Customer 1 has paid in full, though in parts and after a correction, and so has customer 2.
    assert found == {
        3: ("Ada Brook", 1, D("4.00"), zero, zero, zero, zero, D("4.00")),  # no date
        None: (None, 1, D("8.00"), D("8.00"), zero, zero, zero, zero),  # 26 days
        99: (None, 1, D("5.00"), D("5.00"), zero, zero, zero, zero),
    }
    found = {r[0]: tuple(r)[1:] for r in payments.receivables_aging(tables(spark), "2024-06-05").collect()}
    assert found[None][3:5] == (zero, D("8.00")) and found[99][3:5] == (D("5.00"), zero)  # 31 and 30 days


def test_profiles_count_orphans_and_repeats(spark):
    found = {(r[0], r[1]): tuple(r)[2:] for r in quality.profile_tables(frames(spark, bakery())).collect()}
    assert len(found) == 35
    # rows, missing, distinct, without a parent, smallest, largest
    assert found["products", "category_id"] == (6, 1, 4, 1, "1", "99")
    assert found["products", "product_name"] == (6, 0, 4, None, "Hamper", "Rye loaf")
    assert found["orderdetails", "order_id"] == (12, 1, 7, 1, "100", "999")
    assert found["suppliers", "contact_phone"] == (3, 3, 0, None, None, None)


def test_merged_customers(spark, tmp_path):
    # Customers 2 and 4 share an address but for case; 5 and 6 have none.
    rows = bakery()
    rows["customers"] += [(5, "Eve", None, None, None, None), (6, "Eve", "  ", None, None, None)]
    rows["shop_orders"] += [(107, 4, None, D("2.50"))]
    merged = quality.merge_duplicate_customers(tables(spark, rows), str(tmp_path / "merged"))
    found = {r[0]: tuple(r)[1:] for r in merged.collect()}
    assert sorted(found) == [1, 2, 3, 5, 6]
    assert found[2] == ("Ben Cole", "BEN@bakery.test", None, None, dt.date(2021, 7, 1), 2, 3, D("62.50"))
    assert found[3] == ("Ada Brook", None, "555-03", "Mill Lane 9", None, 1, 1, D("4.00"))
    assert found[5][5:] == found[6][5:] == (1, 0, None)
    orders = {r["order_id"]: r["customer_id"] for r in spark.read.parquet(str(tmp_path / "merged/shop_orders")).collect()}
    assert len(orders) == 8 and [orders[n] for n in (105, 106, 107)] == [None, 99, 2]


def month_files(path):
    return {month.name.removeprefix("order_month="): sorted(f.name for f in month.glob("*.parquet")) for month in path.glob("order_month=*")}


def test_sales_table_takes_in_new_lines(spark, tmp_path):
    t, path = tables(spark), tmp_path / "mart"
    mart.create_sales_mart(t, t.orderdetails.where("order_detail_id <= 6"), str(path))
    before = month_files(path)
    mart.refresh_sales_mart(t, t.orderdetails, str(path))
    after = month_files(path)
    assert {month for month in after if after[month] != before.get(month)} == {"2023-12", "2024-05", "__HIVE_DEFAULT_PARTITION__"}
    mart.refresh_sales_mart(t, t.orderdetails, str(path))
    assert month_files(path) == after and all(len(files) <= 2 for files in after.values())
    stored = {r[0]: tuple(r)[1:] for r in mart.read_sales_mart(t, str(path)).collect()}
    assert len(stored) == 11
    assert stored[7] == (103, dt.date(2023, 12, 31), 2, "Ben Cole", 12, "Plum cake", 2, "Cakes", 1, "Northmill", 1, D("20.00"), D("20.00"))
    assert stored[11] == (999, None, None, None, 15, "Hamper", 99, None, 77, None, 1, D("100.00"), D("100.00"))


def test_renamed_rows_rewrite_only_their_months(spark, tmp_path):
    t, path = tables(spark), tmp_path / "mart"
    mart.create_sales_mart(t, t.orderdetails, str(path))
    before = month_files(path)
    later = tables(
        spark,
        customers="1 | Ada Brook | | | |\n 2 | BEN COLE | | | |\n 4 | Dee Snow | | | |\n 99 | New Guest | | | |",
        products="10 | Rye loaf | 4 | 9 | 1 | 3\n 12 | Plum cake | | | |\n 14 | Oat bar | | | |",
        suppliers="2 | | | |\n 1 | Northmill | | |",
    )
    # Ben Cole ordered in December and March; supplier 2 delivers what was sold in March.
    assert mart.refresh_changed_names(t, later, str(path)) == ["2023-12", "2024-03"]
    after = month_files(path)
    assert {month for month in before if after[month] != before[month]} == {"2023-12", "2024-03"}
    stored = {r.order_detail_id: r for r in mart.read_sales_mart(t, str(path)).collect()}
    assert len(stored) == 11 and [stored[i].customer_name for i in (1, 4, 6, 8, 9)] == ["Ada Brook", "BEN COLE", "BEN COLE", "Ada Brook", None]
    assert (stored[3].supplier_name, stored[3].supplier_id, stored[1].category_id) == (None, 2, 1)
    assert mart.refresh_changed_names(t, later, str(path)) == [] and month_files(path) == after


def test_last_price_before_a_sale(spark):
    found = {r[0]: tuple(r)[4:] for r in history.price_before_sale(tables(spark)).collect()}
    none = (None, None)
    # Lines 8, 10 and 11 have no date. Line 2 follows line 7; lines 4 and 5 follow line 1, not each other.
    assert found == {1: none, 2: (dt.date(2023, 12, 31), D("20.00")), 3: none, 4: (dt.date(2024, 1, 10), D("4.00")),
                     5: (dt.date(2024, 1, 10), D("4.00")), 6: none, 7: none, 9: none}


def test_units_sold_while_stock_was_on_order(spark):
    day = dt.date
    bought = [
        (1, 1, 10, 5, day(2024, 1, 10), day(2024, 3, 1)),  # both days count: 2 + 1 + 1
        (2, 1, 10, 5, day(2024, 1, 11), None),
        (3, 1, 10, 5, day(2024, 1, 11), day(2024, 2, 29)),
        (4, 1, 10, 5, day(2024, 3, 1), day(2024, 1, 1)),
        (5, 1, None, 5, day(2024, 3, 1), None),
        (6, 1, 777, 5, day(2024, 3, 1), None),
        (7, 1, 10, None, None, day(2024, 3, 1)),
        (8, 1, 14, 5, day(2024, 5, 5), day(2024, 5, 5)),  # sold, but nobody knows how many
    ]
    found = history.sales_during_restocking(tables(spark), spark.createDataFrame(bought, PURCHASE_ORDERS.raw_struct))
    assert {r[0]: r[5] for r in found.collect()} == {1: 4, 2: 2, 3: 0, 4: None, 5: None, 6: 0, 7: None, 8: 0}


def test_visits_end_after_half_an_hour(spark):
    at = lambda hour, minute: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hour, minutes=minute)
    events = [
        (1, 7, at(23, 0), "view"), (2, 7, at(23, 29), "purchase"), (2, 7, at(23, 29), "purchase"), (3, 7, at(23, 58), "Purchase"),
        (4, 7, at(24, 27), "view"),  # past midnight, 29 minutes later
        (5, 7, at(24, 57), "purchase"),  # exactly half an hour later
        (6, 8, at(23, 10), "view"), (7, None, at(1, 0), "view"), (8, 7, None, "purchase"),
    ]
    found = history.user_sessions(spark.createDataFrame(events, "event_id long, user_id long, ts timestamp_ntz, event_type string"))
    assert sorted(map(tuple, found.collect())) == [
        (7, at(23, 0), at(24, 27), 4, 1), (7, at(24, 57), at(24, 57), 1, 1), (8, at(23, 10), at(23, 10), 1, 0),
    ]


def test_product_versions(spark, tmp_path):
    root = str(tmp_path / "history")
    days = [dt.date(2025, 1, n) for n in range(1, 5)]
    extracts = [
        "1 | A | 1 | 2 | 5 | 1\n 2 | B | | | |\n 3 | C | | 1 | |",
        "1 | A | 1 | 2 | 9 | 1\n 2 | b | | | |\n 4 | D | | | |",
        "1 | A | 1 | 2 | 9 | 1\n 2 | B | | | |\n 3 | C | | 1 | |",
    ]
    for day, extract in zip(days, extracts):
        for _ in range(2):  # a repeated extract changes nothing
            history.update_product_history(tables(spark, products=extract).products, day, root)
    found = sorted((r.product_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.product_name) for r in history.read_product_history(spark, root).collect())
    assert found == [(1, 1, None, "A"), (2, 1, 2, "B"), (2, 2, 3, "b"), (2, 3, None, "B"), (3, 1, 2, "C"), (3, 3, None, "C"), (4, 2, 3, "D")]
    assert len(versioned.committed_versions(spark, root)) == 3


def test_sequences_against_all_that_customers_can_form(spark):
    # Made-up purchases: five products on six days by a dozen customers.
    draws = random.Random(12)
    orders = [(n, n % 12 if n % 13 else None, dt.date(2024, 1, draws.randrange(1, 7)) if n % 17 else None, None) for n in range(1, 60)]
    lines = [(n, draws.randrange(1, 62), draws.choice([1, 2, 3, 4, 5, None]), 1, None, dt.datetime(2024, 1, 1)) for n in range(1, 120)]
    rows = bakery() | {"shop_orders": orders, "orderdetails": lines + lines[:9]}
    found = {tuple(items): count for items, count in history.next_purchases(tables(spark, rows), share="0.3").collect()}
    placed = {order: (customer, day) for order, customer, day, _ in orders if customer is not None and day}
    baskets = {}
    for _, order, product, *_ in lines:
        if order in placed and product:
            baskets.setdefault(placed[order][0], {}).setdefault(placed[order][1], set()).add(product)
    support = Counter()
    for days in baskets.values():
        formed = {()}
        for day in sorted(days):
            formed |= {(*before, product) for before in formed for product in days[day]}
        support.update(formed - {()})
    least = max(2, -(-3 * len(baskets) // 10))
    assert found == {items: n for items, n in support.items() if n >= least} and max(map(len, found)) > 1
    assert not history.next_purchases(tables(spark, products="1 | A | | | |")).collect()


def test_purchases_of_rarely_sold_products_are_not_followed(spark, monkeypatch):
    # Made-up shop: four customers buy product 1 on two days and then one that nobody else buys.
    orders = "\n".join(f"{n} | {n % 4} | 2024-01-{1 + n // 4:02} |" for n in range(12))
    lines = "\n".join(f"{n} | {n} | {1 if n < 8 else n} | 1 | | 2024-02-01" for n in range(12))
    t, held = tables(spark, shop_orders=orders, orderdetails=lines), []
    kind = type(t.orderdetails)
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda rows, *given: held.append(checkpoint(rows, *given)) or held[-1])
    assert {tuple(items): n for items, n in history.next_purchases(t, share="0.5").collect()} == {(1,): 4, (1, 1): 4}
    products = [{row.product_id for row in rows.collect()} for rows in held if "product_id" in rows.columns]
    assert products == [{1, 8, 9, 10, 11}, {1}]
