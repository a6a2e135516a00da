"""The twenty shop reports and their corrected variants on the bakery, against answers
worked out by hand from its rows."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tillroll.plans import affinity, catalog, customers, payments, revenue

from bakery import tables


@pytest.fixture(scope="module")
def t(spark):
    return tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_payments_with_customers_and_orders(t):
    paid = rows(payments.customer_payments(t))
    assert [name for name, *_ in paid] == ["Ada Brook"] * 4 + ["Ben Cole"]
    assert sorted(amount for _, amount, _ in paid) == [1, 10, 15, 25, 60]  # both versions of payment 3
    orders = [(r[0], r[4]) for r in rows(payments.orders_with_payments(t))]
    assert sorted(orders, key=str) == [(100, D("15.00")), (100, D("25.00")), (101, D("1.00")), (101, D("10.00")), (102, None),
                                       (103, D("60.00")), (104, None), (105, None), (106, None)]


def test_payment_methods(t):
    assert dict(rows(payments.payment_method_usage(t))) == {"Cash": 3, "cash": 1, "PayPal": 1, "Gift Card": 1, None: 1}
    assert dict(rows(payments.payment_method_usage(t, collation="UNICODE_CI_AI")))[None] == 1
    assert dict(rows(payments.payment_method_usage_ci(t))) == {"cash": 4, "paypal": 1, "gift card": 1, None: 1}


def test_customers(t):
    # A year before the leap day is 28 February, the day that customer 1 registered.
    assert {r[0] for r in rows(customers.recent_customers(t, as_of="2024-02-29"))} == {1, 2}
    assert rows(customers.customer_spending(t)) == [
        (2, "Ben Cole", D("60.00"), 2, D("60.000000")),  # the order without a total counts, not in the mean
        (1, "Ada Brook", D("50.00"), 2, D("25.000000")),
        (3, "Ada Brook", D("4.00"), 1, D("4.000000")),
    ]
    assert not rows(customers.churn_risk(t, as_of="2024-08-28"))  # exactly 180 days
    assert sorted(rows(customers.churn_risk(t, as_of="2024-08-29"))) == [
        (1, "Ada Brook", dt.date(2024, 3, 1), 181), (2, "Ben Cole", dt.date(2024, 3, 1), 181),
    ]
    assert rows(customers.customers_without_orders(t))[0][0] == 4


def test_catalog(t):
    assert sorted(rows(catalog.products_in_price_range(t))) == [
        ("Hamper", D("100.00")), ("Plum cake", D("30.00")), ("Rye loaf", D("10.00")),
    ]
    assert sorted(rows(catalog.product_categories(t))) == [("Plum cake", "Cakes")] * 2 + [("Rye loaf", "Bread")] * 2
    assert sorted(rows(catalog.cheapest_product_suppliers(t))) == [
        ("Northmill", "Rye loaf", D("4.00")), ("Sugarhill", "Plum cake", D("4.00")),
    ]


def test_revenue_by_order_totals_counts_an_order_for_each_line(t):
    assert {r[:2]: r[2] for r in rows(revenue.annual_category_revenue(t))} == {
        ("Bread", 2024): D("60.00"),  # 40 for order 100, and 10 for each delivery of order 101's line
        ("Cakes", 2024): D("40.00"), ("Cakes", 2023): D("120.00"), ("Cakes", None): D("4.00"),
    }
    # All orders together are 127.00.
    assert rows(revenue.category_sales_share(t)) == [("Cakes", D("129.133858")), ("Bread", D("47.244094"))]
    assert rows(revenue.top_revenue_category(t)) == [("Cakes", D("164.00"))]


def test_revenue_at_prices(t):
    assert {r[:2]: r[2:] for r in rows(revenue.product_sales(t))} == {
        ("Rye loaf", "Bread"): (7, D("35.00")), ("Plum cake", "Cakes"): (13, D("94.00")),
    }
    assert {r[:2]: r[2] for r in rows(revenue.supplier_revenue(t))} == {
        ("Northmill", "Bread"): D("40.00"), ("Northmill", "Cakes"): D("60.00"), ("Sugarhill", "Cakes"): D("44.00"),
    }
    assert {r[:2]: r[2] for r in rows(revenue.supplier_revenue(t, "paid_price"))} == {
        ("Northmill", "Bread"): D("35.00"), ("Northmill", "Cakes"): D("50.00"), ("Sugarhill", "Cakes"): D("44.00"),
    }
    assert sum(r[2] for r in rows(revenue.annual_category_revenue(t, "paid_price"))) == D("129.00")
    assert rows(revenue.category_sales_share(t, "paid_price")) == [("Cakes", D("72.868217")), ("Bread", D("27.131783"))]
    assert rows(revenue.top_revenue_category(t, "paid_price")) == [("Cakes", D("94.00"))]


def test_bought_together_and_by_others(t):
    assert sorted(rows(affinity.product_pairs(t))) == [("Plum cake", "Plum cake", 1), ("Rye loaf", "Plum cake", 1)]
    names = ["Hamper", "Oat bar", "Plum cake", "Rye loaf"]
    both = [("Ada Brook", "Ben Cole"), ("Ben Cole", "Ada Brook")]
    assert rows(affinity.co_buyers(t)) == [(*pair, name) for pair in both for name in names]
    assert rows(affinity.co_buyers(t, shared_only=True)) == [(*both[0], "Plum cake"), (*both[0], "Rye loaf"), (*both[1], "Plum cake")]


def test_ties_and_zeros(spark):
    t = tables(
        spark,
        categories="1 | Zeta \n 2 | Alpha",
        products="1 | A | 1 | 5 | |\n 2 | B | 2 | 5 | |",
        shop_orders="1 | 1 | 2024-01-01 | 0",
        orderdetails="1 | 1 | 1 | 1 | 5 | 2024-01-01\n 2 | 1 | 2 | 1 | 5 | 2024-01-01",
    )
    assert rows(revenue.top_revenue_category(t, "paid_price")) == [("Alpha", D("5.00"))]
    assert sorted(rows(revenue.category_sales_share(t))) == [("Alpha", None), ("Zeta", None)]
    assert not rows(catalog.cheapest_product_suppliers(t))  # the cheapest products have no supplier


def test_a_product_twice_in_an_order_pairs_twice(spark):
    lines = "\n".join(f"{i} | 1 | {product} | 1 | 1 | 2024-01-01" for i, product in enumerate([1, 1, 2]))
    t = tables(spark, products="1 | A | | | |\n 2 | B | | | |", shop_orders="1 | 1 | |", orderdetails=lines)
    assert rows(affinity.product_pairs(t)) == [("A", "B", 2)]


def test_customers_buying_again_pair_with_themselves_by_default(spark):
    t = tables(
        spark,
        customers="1 | Eve | | | |",
        products="1 | A | | | |",
        shop_orders="1 | 1 | |\n 2 | 1 | |",
        orderdetails="1 | 1 | 1 | 1 | 1 | 2024-01-01\n 2 | 2 | 1 | 1 | 1 | 2024-01-01",
    )
    assert rows(affinity.co_buyers(t)) == [("Eve", "Eve", "A")]
    assert not rows(affinity.co_buyers(t, shared_only=True))


def test_methods_merge_under_a_collation(spark):
    t = tables(spark, payments="\n".join(f"{i} | 1 | | {method} | 1 | 2024-01-01" for i, method in enumerate(["Cash", "cash", "Cásh"])))
    assert [n for _, n in rows(payments.payment_method_usage(t, collation="UNICODE_CI_AI"))] == [3]
