"""Basket mining, co-buyers and the approximate reports against brute force in plain
Python on small inputs built here, and against exact Spark answers on the shared tables."""

import datetime as dt
import itertools
import math
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll.plans import affinity, approx
from tillroll.schema import SPECS
from tillroll.sources import Tables

from locations import data_root

ARRIVED = dt.datetime(2024, 1, 1)


def random_shop(spark, seed, customers=12, products=8, orders=40, names=6):
    """A made-up shop with repeated names, NULL names, unknown ids and repeated lines."""
    rnd = random.Random(seed)
    name_pool = [f"N{i}" for i in range(names)] + [None]
    cust = [(c, rnd.choice(name_pool), None, None, None, None) for c in range(1, customers + 1)]
    prods = [(p, rnd.choice([f"P{i}" for i in range(products // 2)] + [None]), 1, D("1.00"), 1, 1) for p in range(1, products + 1)]
    ords, lines = [], []
    for o in range(1, orders + 1):
        ords.append((o, rnd.choice(list(range(1, customers + 3)) + [None]), dt.date(2024, 1, 1), D("1.00")))
        for _ in range(rnd.randint(0, 4)):
            lines.append((len(lines) + 1, rnd.choice(list(range(1, orders + 2))), rnd.choice(list(range(1, products + 2)) + [None]), 1, D("1.00"), ARRIVED))
    rows = {"customers": cust, "products": prods, "shop_orders": ords, "orderdetails": lines}
    frames = {k: spark.createDataFrame(v, SPECS[k].raw_struct) for k, v in rows.items()}
    return Tables.of(**frames), rows


def _sort_key(row):
    return tuple((v is not None, v or "") for v in row)


def brute_co_buyers(rows, shared_only, limit):
    names = {c[0]: c[1] for c in rows["customers"]}
    owner = {o[0]: o[1] for o in rows["shop_orders"]}
    pname = {p[0]: p[1] for p in rows["products"]}
    buys = [(l[1], l[2]) for l in rows["orderdetails"] if l[2] is not None and owner.get(l[1]) in names]
    if not shared_only:
        pairs = {(names[owner[o1]], names[owner[o2]]) for (o1, p1), (o2, p2) in itertools.product(buys, buys) if p1 == p2 and o1 != o2}
        result = {(a, b, n) for a, b in pairs for n in set(pname.values())} if rows["products"] else set()
    else:
        result = {
            (names[owner[o1]], names[owner[o2]], pname[p1])
            for (o1, p1), (o2, p2) in itertools.product(buys, buys)
            if p1 == p2 and p1 in pname and owner[o1] < owner[o2]
        }
    ordered = sorted(result, key=_sort_key)
    return ordered if limit is None else ordered[:limit]


@pytest.mark.parametrize("seed", range(6))
@pytest.mark.parametrize("shared_only", [False, True])
def test_co_buyers_match_brute_force(spark, seed, shared_only):
    t, rows = random_shop(spark, seed)
    for limit in ([3, 10] if not shared_only else [3, 10, None]):
        got = [tuple(r) for r in affinity.co_buyers(t, shared_only=shared_only, limit=limit).collect()]
        want = brute_co_buyers(rows, shared_only, limit)
        if limit is None:
            got = sorted(got, key=_sort_key)
        assert got == want


def test_co_buyers_look_at_few_names(spark, monkeypatch):
    t, rows = random_shop(spark, 7, customers=80, products=3, orders=200, names=60)
    stored, store = [], affinity._materialize
    monkeypatch.setattr(affinity, "_materialize", lambda df: stored.append(store(df)) or stored[-1])
    got = [tuple(r) for r in affinity.co_buyers(t, limit=2).collect()]
    assert got == brute_co_buyers(rows, False, 2)
    assert 0 < stored[0].select("name").distinct().count() <= 20
    assert not any("name" in df.columns for df in stored[1:])


def test_co_buyers_look_further_when_the_first_buyer_has_few_partners(spark):
    t, rows = random_shop(spark, 8, customers=40, products=4, orders=80, names=40)
    # The smallest name of all buys once, what nobody else buys.
    rows["customers"].append((900, "", None, None, None, None))
    rows["products"].append((900, "Rare", 1, D("1.00"), 1, 1))
    rows["shop_orders"].append((900, 900, dt.date(2024, 1, 1), D("1.00")))
    rows["orderdetails"].append((900, 900, 900, 1, D("1.00"), ARRIVED))
    rows["customers"] = [c for c in rows["customers"] if c[1] is not None]
    t = Tables.of(**{k: spark.createDataFrame(v, SPECS[k].raw_struct) for k, v in rows.items()})
    for limit in (1, 10):
        assert [tuple(r) for r in affinity.co_buyers(t, limit=limit).collect()] == brute_co_buyers(rows, False, limit)


def baskets_of(rows):
    b = {}
    for l in rows["orderdetails"]:
        if l[1] is not None:
            items = b.setdefault(l[1], set())
            if l[2] is not None:
                items.add(l[2])
    return list(b.values())


def brute_itemsets(baskets, min_count):
    counts = Counter()
    for b in baskets:
        for k in range(1, len(b) + 1):
            for s in itertools.combinations(sorted(b), k):
                counts[s] += 1
    return {s: c for s, c in counts.items() if c >= min_count}


def basket_shop(spark, seed=3, orders=300, products=12):
    rnd = random.Random(seed)
    lines = []
    for o in range(1, orders + 1):
        for _ in range(rnd.randint(1, 5)):
            p = min(products, int(rnd.expovariate(0.35)) + 1)
            lines.append((len(lines) + 1, o, p, 1, D("1.00"), ARRIVED))
    lines.append((len(lines) + 1, None, 1, 1, D("1.00"), ARRIVED))
    # Orders whose only lines lack a product: empty baskets that still count.
    for o in range(orders + 1, orders + 4):
        lines.append((len(lines) + 1, o, None, 1, D("1.00"), ARRIVED))
    rows = {"orderdetails": lines}
    return Tables.of(orderdetails=spark.createDataFrame(lines, SPECS["orderdetails"].raw_struct)), rows


def test_frequent_itemsets_and_rules_match_brute_force(spark):
    t, rows = basket_shop(spark)
    baskets = baskets_of(rows)
    min_count = max(2, math.ceil(0.001 * len(baskets)))
    want = brute_itemsets(baskets, min_count)
    got = {tuple(r["items"]): r["support_count"] for r in affinity.frequent_itemsets(t).collect()}
    assert got == want
    n = len(baskets)
    rules = {(tuple(r["antecedent"]), r["consequent"]): r for r in affinity.association_rules(t).collect()}
    expected = {}
    for s, c in want.items():
        if len(s) < 2:
            continue
        for y in s:
            ante = tuple(x for x in s if x != y)
            conf = c / want[ante]
            if conf >= 0.3:
                expected[(ante, y)] = (c, conf, conf / (want[(y,)] / n))
    assert set(rules) == set(expected)
    for k, (c, conf, lift) in expected.items():
        assert rules[k]["support_count"] == c
        assert rules[k]["confidence"] == pytest.approx(conf)
        assert rules[k]["lift"] == pytest.approx(lift)


def test_bundle_components_match_union_find(spark):
    t, rows = basket_shop(spark, seed=5, orders=200, products=20)
    pair_counts = Counter()
    for b in baskets_of(rows):
        for a, c in itertools.combinations(sorted(b), 2):
            pair_counts[(a, c)] += 1
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for (a, c), n in pair_counts.items():
        if n >= 5:
            ra, rc = find(a), find(c)
            parent[max(ra, rc)] = min(ra, rc)
    want = {x: find(x) for x in parent}
    got = {r[0]: r[1] for r in affinity.product_bundle_components(t).collect()}
    assert got == want


def test_frequent_pairs_within_tolerance(spark):
    t, rows = basket_shop(spark, seed=9, orders=2000, products=40)
    baskets = baskets_of(rows)
    n, s, e = len(baskets), 0.02, 0.005
    exact = Counter()
    for b in baskets:
        for pair in itertools.combinations(sorted(b), 2):
            exact[pair] += 1
    got = {(r[0], r[1]): r[2] for r in affinity.approx_frequent_product_pairs(t, s=s, e=e).collect()}
    for pair, c in exact.items():
        if c >= s * n:
            assert pair in got
        if c < (s - e) * n:
            assert pair not in got
    for pair, c in got.items():
        assert abs(c - exact[pair]) <= e * n


def test_approx_distinct_buyers_within_five_percent(spark):
    t = Tables.at(spark, os.path.join(data_root(), "sf0.01"))
    exact = (
        t.orderdetails.where("product_id IS NOT NULL")
        .join(t.shop_orders.where("customer_id IS NOT NULL"), "order_id")
        .groupBy("product_id")
        .agg(F.count_distinct("customer_id").alias("exact"))
    )
    rows = approx.approx_distinct_buyers_per_product(t).join(exact, "product_id", "full").collect()
    assert rows
    for r in rows:
        assert r["buyers"] is not None and r["exact"] is not None
        assert abs(r["buyers"] - r["exact"]) <= max(0.05 * r["exact"], 1)


def test_approx_quantiles_rank_error(spark):
    t = Tables.at(spark, os.path.join(data_root(), "sf0.01"))
    got = {r["year"]: r for r in approx.approx_order_value_quantiles(t).collect()}
    valid = t.shop_orders.where("order_date IS NOT NULL AND total_amount IS NOT NULL")
    per_year = defaultdict(list)
    for r in valid.select(F.year("order_date").alias("y"), "total_amount").collect():
        per_year[r["y"]].append(r["total_amount"])
    assert set(got) == set(per_year)
    for y, values in per_year.items():
        assert got[y]["orders"] == len(values)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            share = sum(v <= got[y][col] for v in values) / len(values)
            assert abs(share - q) <= 0.01
            assert got[y][col] in values


def test_itemsets_on_fewer_baskets_than_the_threshold(spark):
    lines = [(1, 1, 1, 1, D("1.00"), ARRIVED), (2, 1, 2, 1, D("1.00"), ARRIVED)]
    t = Tables.of(orderdetails=spark.createDataFrame(lines, SPECS["orderdetails"].raw_struct))
    assert affinity.frequent_itemsets(t).count() == 0
    assert affinity.association_rules(t).count() == 0


def test_components_on_long_shuffled_chains(spark):
    from tillroll.operators import connected_components

    rnd = random.Random(11)
    ids = list(range(1, 601))
    rnd.shuffle(ids)
    # Two paths of 300 vertices each with ids in random order, plus a repeated edge.
    edges = [(ids[i], ids[i + 1]) for i in range(299)] + [(ids[i], ids[i + 1]) for i in range(300, 599)]
    edges.append((ids[1], ids[0]))
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r[0]: r[1] for r in connected_components(df).collect()}
    first, second = set(ids[:300]), set(ids[300:])
    assert set(got) == first | second
    assert all(got[v] == min(first) for v in first) and all(got[v] == min(second) for v in second)


def hot_shop(spark, seed=21, customers=10, products=8, orders=60):
    """A made-up shop where customer 1 places a third of the orders and product 1 is on
    a third of the lines, with NULL and repeated names."""
    rnd = random.Random(seed)
    cust = [(c, rnd.choice(["A", "B", "C", None]), None, None, None, None) for c in range(1, customers + 1)]
    prods = [(p, rnd.choice(["X", "Y", None]), 1, D("1.00"), 1, 1) for p in range(1, products + 1)]
    ords, lines = [], []
    for o in range(1, orders + 1):
        ords.append((o, 1 if o % 3 == 0 else rnd.randint(2, customers), dt.date(2024, 1, 1), D("1.00")))
        for _ in range(rnd.randint(1, 4)):
            p = 1 if rnd.random() < 0.33 else rnd.randint(2, products)
            lines.append((len(lines) + 1, o, p, 1, D("1.00"), ARRIVED))
    rows = {"customers": cust, "products": prods, "shop_orders": ords, "orderdetails": lines}
    frames = {k: spark.createDataFrame(v, SPECS[k].raw_struct) for k, v in rows.items()}
    return Tables.of(**frames), rows


def test_hot_keys_match_brute_force(spark):
    t, rows = hot_shop(spark)
    for shared_only, limit in ((False, 10), (True, 10), (True, None)):
        got = [tuple(r) for r in affinity.co_buyers(t, shared_only=shared_only, limit=limit).collect()]
        if limit is None:
            got = sorted(got, key=_sort_key)
        assert got == brute_co_buyers(rows, shared_only, limit)
    names = {p[0]: p[1] for p in rows["products"]}
    by_order = defaultdict(list)
    for line in rows["orderdetails"]:
        by_order[line[1]].append(line[2])
    pairs = Counter()
    for ids in by_order.values():
        for a, b in itertools.product(ids, ids):
            if a < b:
                pairs[(names[a], names[b])] += 1
    got_pairs = {(r[0], r[1]): r[2] for r in affinity.product_pairs(t).collect()}
    assert got_pairs == dict(pairs)
    baskets = baskets_of(rows)
    want = brute_itemsets(baskets, max(2, math.ceil(0.001 * len(baskets))))
    assert {tuple(r["items"]): r["support_count"] for r in affinity.frequent_itemsets(t).collect()} == want
