"""Products bought together: line pairs, customers who bought the same products,
frequent itemsets, association rules, bundles and frequent pairs.

No report here enumerates all buyer pairs of a product: a popular product is bought
by a large share of customers, so that would be quadratic in the data. The co-buyer
reports instead find the first ``limit`` rows of their sorted result exactly, by
bounding the candidate first names before pairing (see ``co_buyers``). Pairs inside
a basket are produced by a self-join on order_id, which adaptive execution can split
when one order is huge. Frequent itemsets are mined level by level with joins, so no
basket is ever gathered into a single row or task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators import basket_count, basket_items, connected_components, item_support, pair_support
from tillroll.session import shared_root
from tillroll.sources import Tables


def product_pairs(t: Tables) -> DataFrame:
    """product1, product2, times_bought_together: line pairs of one order with
    product_id1 < product_id2, counted per (name of lower id, name of higher id).

    Lines are first counted per (order, product); a pair of such groups contributes the
    product of their counts, so repeated lines are paired exactly as the line-level
    self-join would pair them.
    """
    counted = (
        t.orderdetails.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .groupBy("order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    a = counted.select("order_id", F.col("product_id").alias("p1"), F.col("n").alias("n1"))
    b = counted.select("order_id", F.col("product_id").alias("p2"), F.col("n").alias("n2"))
    per_id_pair = (
        a.join(b, "order_id")
        .where(F.col("p1") < F.col("p2"))
        .groupBy("p1", "p2")
        .agg(F.sum(F.col("n1") * F.col("n2")).alias("pairs"))
    )
    names = t.products.select("product_id", "product_name")
    return (
        per_id_pair.join(names.select(F.col("product_id").alias("p1"), F.col("product_name").alias("product1")), "p1")
        .join(names.select(F.col("product_id").alias("p2"), F.col("product_name").alias("product2")), "p2")
        .groupBy("product1", "product2")
        .agg(F.sum("pairs").cast("bigint").alias("times_bought_together"))
    )


def _product_buyers(t: Tables) -> DataFrame:
    """(product_id, customer_id, orders): distinct orders per product and known customer.

    Reduced to one row per (product, customer) before the customers join, so the guest
    checkout customer is one row per product rather than a hot join key."""
    items = basket_items(t.orderdetails)
    return (
        items.join(t.shop_orders.select("order_id", "customer_id"), "order_id")
        .where(F.col("customer_id").isNotNull())
        .groupBy("product_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def _materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, so that plans
    using it several times do not recompute it."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _sorted_first(df: DataFrame, cols: list[str], limit: int) -> DataFrame:
    return df.orderBy(*[F.asc_nulls_first(c) for c in cols]).limit(limit)


def co_buyers(t: Tables, shared_only: bool = False, limit: int | None = 10) -> DataFrame:
    """customer1, customer2, product_name: the first ``limit`` rows sorted ascending,
    code-point order, NULLs first.

    Default: every name pair whose customers bought a common product in two different
    orders (a repeat buyer pairs with their own name; pairs go both ways), crossed with
    every distinct product name, as the standard report defines it.
    ``shared_only``: pairs of different customers (lower id first) with the product
    they both bought. With ``limit=None`` the shared-only form returns every triple.
    """
    if shared_only:
        return _co_buyers_shared(t, limit)
    if limit is None:
        raise ValueError("the default form crosses every pair with every product name; give a limit")
    return _co_buyers_crossed(t, limit)


def _co_buyers_crossed(t: Tables, limit: int) -> DataFrame:
    first_pairs = _first_pairs_of_first_buyer(t, limit)
    if first_pairs is None:
        first_pairs = _first_pairs(_buyers_by_name(t), limit)
    first_products = _sorted_first(t.products.select("product_name").distinct(), ["product_name"], limit)
    # Both sides hold at most ``limit`` rows, so this product is bounded by limit x limit.
    crossed = first_pairs.crossJoin(F.broadcast(first_products))
    return _sorted_first(crossed, ["customer1", "customer2", "product_name"], limit)


def _first_pairs_of_first_buyer(t: Tables, limit: int) -> DataFrame | None:
    """The first pairs, if they all belong to the smallest name that bought anything and its
    partners are among the smallest names too; else None. Only the orders of those names
    are shuffled. No other name can come before them, so the pairs are exact."""
    for taken in (10 * limit, 100 * limit):
        by_name = _buyers_among_first_names(t, taken)
        first = _sorted_first(by_name.select("name"), ["name"], 1).first()
        if first is not None:
            pairs = _materialize(_first_pairs(by_name, limit))
            if pairs.where(F.col("customer1").eqNullSafe(F.lit(first["name"]))).count() == limit:
                return pairs
    return None


def _buyers_among_first_names(t: Tables, taken: int) -> DataFrame:
    """``_buyers_by_name`` as if only customers with the ``taken`` smallest names existed.
    Their ids and orders are held first, so that Spark knows how few they are and need not
    shuffle the tables they are joined to."""
    names = _sorted_first(t.customers.select(F.col("name").alias("_name")).distinct(), ["_name"], taken)
    customers = t.customers.join(F.broadcast(names), F.col("name").eqNullSafe(F.col("_name")), "left_semi")
    customers = customers.select("customer_id", "name").persist()
    customers.count()
    orders = t.shop_orders.join(customers, "customer_id", "left_semi").select("order_id", "customer_id").persist()
    orders.count()
    lines = t.orderdetails.join(orders, "order_id", "left_semi")
    by_name = _buyers_by_name(Tables.of(customers=customers, shop_orders=orders, orderdetails=lines))
    orders.unpersist()
    customers.unpersist()
    return by_name


def _buyers_by_name(t: Tables) -> DataFrame:
    """(product_id, name, orders, names): who bought a product, and under how many names."""
    buyers = _product_buyers(t).join(t.customers.select("customer_id", "name"), "customer_id")
    # (product, name, orders): distinct orders of customers with that name buying the product.
    by_name = buyers.groupBy("product_id", "name").agg(F.sum("orders").alias("orders"))
    # Names per product by aggregation, not a window, so a hot product is not one task.
    names = by_name.groupBy("product_id").agg(F.count(F.lit(1)).alias("names"))
    # Read by every branch below: written once to the shared checkpoint folder.
    return _materialize(by_name.join(names, "product_id"))


def _first_pairs(by_name: DataFrame, limit: int) -> DataFrame:
    # A name has a partner through p if p has another buyer name, or two orders of its own.
    eligible = by_name.where((F.col("names") >= 2) | (F.col("orders") >= 2))
    first_names = _sorted_first(eligible.select("name").distinct(), ["name"], limit)
    left = eligible.join(F.broadcast(first_names.withColumnRenamed("name", "n1")), F.col("name").eqNullSafe(F.col("n1")))
    left = left.select("product_id", "n1", F.col("orders").alias("own_orders"))
    # Only each product's limit+1 smallest names can be among the first partners.
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.asc_nulls_first("name")))
    right = by_name.withColumn("_r", rank).where(F.col("_r") <= limit + 1).select(
        "product_id", F.col("name").alias("n2")
    )
    same = F.col("n1").eqNullSafe(F.col("n2"))
    pairs = (
        left.join(right, "product_id")
        .where(~same | (F.col("own_orders") >= 2))
        .select(F.col("n1").alias("customer1"), F.col("n2").alias("customer2"))
        .distinct()
    )
    return _sorted_first(pairs, ["customer1", "customer2"], limit)


def _co_buyers_shared(t: Tables, limit: int | None) -> DataFrame:
    buyers = (
        _product_buyers(t)
        .select("product_id", "customer_id")
        .join(t.customers.select("customer_id", "name"), "customer_id")
    )
    # Per (product, name): the smallest and largest customer id with that name.
    by_name = _materialize(
        buyers.groupBy("product_id", "name")
        .agg(F.min("customer_id").alias("min_id"), F.max("customer_id").alias("max_id"))
        .join(t.products.select("product_id", "product_name"), "product_id")
    )
    # (n1, n2) qualifies through p when some n1 buyer has a smaller id than some n2 buyer.
    right = by_name.select("product_id", F.col("name").alias("customer2"), "max_id")
    if limit is None:
        left = by_name
    else:
        top_id = by_name.groupBy("product_id").agg(F.max("max_id").alias("_top"))
        eligible = by_name.join(top_id, "product_id").where(F.col("min_id") < F.col("_top"))
        first_names = _sorted_first(eligible.select("name").distinct(), ["name"], limit)
        left = eligible.join(
            F.broadcast(first_names.withColumnRenamed("name", "_n")), F.col("name").eqNullSafe(F.col("_n"))
        )
    left = left.select("product_id", F.col("name").alias("customer1"), "min_id", "product_name")
    triples = (
        left.join(right, "product_id")
        .where(F.col("min_id") < F.col("max_id"))
        .select("customer1", "customer2", "product_name")
        .distinct()
    )
    if limit is None:
        return triples
    return _sorted_first(triples, ["customer1", "customer2", "product_name"], limit)


def min_support_count(baskets: int, share: float = 0.001, floor: int = 2) -> int:
    return max(floor, math.ceil(share * baskets))


def _next_candidates(level: DataFrame, k: int) -> DataFrame:
    """Itemsets of size k+1 whose every k-subset is frequent, from the frequent
    k-itemsets (sorted arrays): two sets sharing their first k-1 items are joined on that
    prefix, an equi-join, and the candidate keeps only if all its k-subsets are frequent."""
    a = level.select(F.col("items").alias("a"))
    b = level.select(F.col("items").alias("b"))
    joined = a.join(b, F.slice("a", 1, k - 1) == F.slice("b", 1, k - 1)).where(
        F.element_at("a", k) < F.element_at("b", k)
    )
    cands = joined.select(F.concat("a", F.array(F.element_at("b", k))).alias("cand")).distinct()
    subsets = cands.select("cand", F.posexplode("cand").alias("pos", "item")).select(
        "cand", F.filter("cand", lambda x, i: i != F.col("pos")).alias("items")
    )
    missing = subsets.join(level.select("items"), "items", "left_anti").select("cand").distinct()
    return cands.join(missing, "cand", "left_anti")


def _mine_itemsets(t: Tables, share: float, floor: int) -> tuple[DataFrame, int]:
    """All frequent itemsets as (items, support_count), and the number of baskets.

    Level-wise: single items are counted per basket item, pairs by the self-join of
    basket items on order_id, and each larger level by joining basket items to the
    candidate's items and keeping (basket, candidate) groups that match every item.
    No basket is ever gathered into one row. Frequent levels are checkpointed to the
    shared folder, so each level reads the previous one instead of recomputing it.
    """
    spark = t.orderdetails.sparkSession
    shared_root(spark)
    n = basket_count(t.orderdetails).first()["n"]
    min_count = min_support_count(n, share, floor)
    items = basket_items(t.orderdetails)
    singles = item_support(items).where(F.col("baskets") >= min_count)
    # Only frequent products can be in a frequent itemset.
    kept = items.join(singles.select("product_id"), "product_id").checkpoint(eager=True)
    levels = [singles.select(F.array("product_id").alias("items"), F.col("baskets").alias("support_count"))]
    level = (
        pair_support(kept)
        .where(F.col("baskets") >= min_count)
        .select(F.array("product_a", "product_b").alias("items"), F.col("baskets").alias("support_count"))
        .checkpoint(eager=True)
    )
    k = 2
    while not level.isEmpty():
        levels.append(level)
        cands = _next_candidates(level.select("items"), k)
        parts = cands.select("cand", F.explode("cand").alias("product_id"))
        matched = (
            kept.join(parts, "product_id")
            .groupBy("order_id", "cand")
            .agg(F.count(F.lit(1)).alias("hits"))
            .where(F.col("hits") == k + 1)
        )
        level = (
            matched.groupBy("cand")
            .agg(F.count(F.lit(1)).alias("support_count"))
            .where(F.col("support_count") >= min_count)
            .select(F.col("cand").alias("items"), "support_count")
            .checkpoint(eager=True)
        )
        k += 1
    out = levels[0]
    for more in levels[1:]:
        out = out.unionByName(more)
    return out.select(F.col("items").cast("array<bigint>"), F.col("support_count").cast("bigint")), n


def frequent_itemsets(t: Tables, share: float = 0.001, floor: int = 2) -> DataFrame:
    """items (ascending ids), support_count for every itemset, singles included, held by
    at least max(floor, ceil(share x N)) of the N baskets. A basket is the set of
    distinct products of one order; an order whose lines lack products is an empty
    basket and still counts in N."""
    itemsets, _ = _mine_itemsets(t, share, floor)
    return itemsets


def association_rules(t: Tables, share: float = 0.001, floor: int = 2, min_confidence: float = 0.3) -> DataFrame:
    """antecedent, consequent, support_count, confidence, lift for every rule 'baskets
    with the antecedent also hold the consequent' drawn from a frequent itemset of two
    or more items, with confidence >= min_confidence. lift = confidence / (share of
    baskets holding the consequent)."""
    itemsets, n = _mine_itemsets(t, share, floor)
    rules = itemsets.where(F.size("items") >= 2).select(
        "items", "support_count", F.posexplode("items").alias("pos", "consequent")
    ).select(
        F.filter("items", lambda x, i: i != F.col("pos")).alias("antecedent"),
        "consequent",
        "support_count",
    )
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("support_count").alias("_ante"))
    single = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support_count").alias("_cons")
    )
    scored = rules.join(ante, "antecedent").join(single, "consequent").withColumn(
        "confidence", F.col("support_count").cast("double") / F.col("_ante").cast("double")
    )
    return scored.where(F.col("confidence") >= min_confidence).select(
        "antecedent",
        "consequent",
        "support_count",
        "confidence",
        (F.col("confidence") / (F.col("_cons").cast("double") / F.lit(float(n)))).alias("lift"),
    )


def product_bundle_components(t: Tables, min_baskets: int = 5) -> DataFrame:
    """product_id, component_id: products linked by sharing at least ``min_baskets``
    baskets, grouped into connected components named by their smallest product id."""
    items = basket_items(t.orderdetails)
    # A pair can only reach the threshold if both products do.
    popular = item_support(items).where(F.col("baskets") >= min_baskets).select("product_id")
    edges = pair_support(items.join(popular, "product_id")).where(F.col("baskets") >= min_baskets)
    comps = connected_components(edges, "product_a", "product_b")
    return comps.select(F.col("vertex").alias("product_id"), F.col("component").alias("component_id"))


def approx_frequent_product_pairs(t: Tables, s: float = 0.002, e: float = 0.0005) -> DataFrame:
    """product_a, product_b, baskets for pairs held by at least a share s of the baskets.

    Counts are exact. The cut is placed at (s - e/2) x N, inside the tolerated band, so
    floating point rounding of s x N cannot drop a qualifying pair. Only products that
    pass the same cut can form such a pair; there are at most
    (distinct lines / baskets) / (s - e/2) of them, a bound that does not grow with the
    data, so they are broadcast.
    """
    items = basket_items(t.orderdetails)
    cut = F.lit(s - e / 2.0) * basket_count(t.orderdetails).scalar()
    popular = item_support(items).where(F.col("baskets") >= cut).select("product_id")
    pairs = pair_support(items.join(F.broadcast(popular), "product_id"))
    return pairs.where(F.col("baskets") >= cut).select(
        "product_a", "product_b", F.col("baskets").cast("bigint")
    )


APPROX_FREQUENT_PRODUCT_PAIRS_SQL = """
WITH items AS (
  SELECT DISTINCT order_id, product_id FROM orderdetails
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM orderdetails WHERE order_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
HAVING count(*) >= 0.00175 * (SELECT n FROM n)
"""
