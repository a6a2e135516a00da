"""Revenue reports: by category and year, by supplier, by product, category shares and
the top category, plus monthly, daily and per-category rankings.

Two valuation bases exist. ``basis="order_total"`` repeats the order header's total on
every joined order line, as the standard reports define it, so an order with k lines
counts k times. ``basis="paid_price"`` values each line at quantity x price paid.

Plan shape: order lines are first aggregated per product_id (after the order join
where the year is needed), with map-side partial aggregation absorbing hot products,
and only then joined to the product and category dimensions and regrouped by name.
The fact table is never joined to a dimension row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import cents, from_cents, line_cents, percent_of
from tillroll.operators import tasks_for, unique_lines, unique_lines_by_order
from tillroll.sources import Tables

BASES = ("order_total", "paid_price")


def _check_basis(basis: str) -> None:
    if basis not in BASES:
        raise ValueError(f"basis must be one of {BASES}, got {basis!r}")


def product_categories_dim(t: Tables) -> DataFrame:
    """(product_id, product_name, category_id, category_name) for categorised products."""
    return t.products.select("product_id", "product_name", "category_id").join(
        t.categories.select("category_id", "category_name"), "category_id"
    )


def _order_years(t: Tables) -> DataFrame:
    return t.shop_orders.select("order_id", "order_date", "total_amount")


def _product_amounts(t: Tables, basis: str, by_year: bool) -> DataFrame:
    """Per product_id (and year): the amount in cents each basis assigns to its joined
    lines."""
    lines = t.orderdetails.select("order_id", "product_id", "quantity", "price_at_purchase")
    if basis == "order_total" or by_year:
        lines = lines.join(_order_years(t), "order_id")
    keys = ["product_id"] + ([F.year("order_date").alias("year")] if by_year else [])
    amount = cents("total_amount") if basis == "order_total" else line_cents()
    return lines.groupBy(*keys).agg(F.sum(amount).alias("amount"))


def _category_amounts(t: Tables, basis: str, by_year: bool) -> DataFrame:
    """Per category name (and year): the amount in cents. The reports of a batch share the
    amounts per year, as each would otherwise join all lines to their orders."""
    if not t.in_batch or basis != "order_total":
        return _work_out_category_amounts(t, basis, by_year)
    yearly = t.shared_step("category_amounts", lambda: _work_out_category_amounts(t, basis, by_year=True))
    return yearly if by_year else yearly.groupBy("category_name").agg(F.sum("amount").alias("amount"))


def _work_out_category_amounts(t: Tables, basis: str, by_year: bool) -> DataFrame:
    per_product = _product_amounts(t, basis, by_year)
    dim = product_categories_dim(t).select("product_id", "category_name")
    keys = ["category_name"] + (["year"] if by_year else [])
    return per_product.join(dim, "product_id").groupBy(*keys).agg(F.sum("amount").alias("amount"))


def annual_category_revenue(t: Tables, basis: str = "order_total") -> DataFrame:
    """category_name, year, annual_revenue.

    order_total: sum of the order's total once per joined line (decimal(20,2)).
    paid_price: sum of quantity x price paid (decimal(31,2)). Lines join their order
    for its year either way, and a NULL order date gives a NULL year.
    """
    _check_basis(basis)
    precision = 20 if basis == "order_total" else 31
    return _category_amounts(t, basis, by_year=True).select(
        "category_name",
        F.col("year").cast("int"),
        from_cents("amount", precision).alias("annual_revenue"),
    )


def category_sales_share(t: Tables, basis: str = "order_total") -> DataFrame:
    """category_name, percentage_contribution (decimal(38,6)), highest first, NULL last.

    order_total: the denominator is the sum of total_amount over all orders, lines or
    not, so shares can add up to more than 100. paid_price: the denominator is the sum
    of all category numerators, so shares add up to 100.
    """
    _check_basis(basis)
    num = _category_amounts(t, basis, by_year=False)
    if basis == "order_total":
        denominator = t.shop_orders.agg(F.sum(cents("total_amount"))).scalar()
    else:
        # One row per category name: a bounded set, so one task may total it.
        denominator = F.sum("amount").over(Window.partitionBy())
    return num.select(
        "category_name", percent_of(F.col("amount"), denominator).alias("percentage_contribution")
    ).orderBy(F.desc_nulls_last("percentage_contribution"), F.asc("category_name"))


def top_revenue_category(t: Tables, basis: str = "order_total", n: int = 1) -> DataFrame:
    """The n category names with the highest all-time revenue; ties go to the smaller
    name in code-point order, NULL totals rank last."""
    _check_basis(basis)
    precision = 20 if basis == "order_total" else 31
    return (
        _category_amounts(t, basis, by_year=False)
        .orderBy(F.desc_nulls_last("amount"), F.asc("category_name"))
        .limit(n)
        .select("category_name", from_cents("amount", precision).alias("total_revenue"))
    )


def supplier_revenue(t: Tables, basis: str = "list_price") -> DataFrame:
    """supplier_name, category_name, total_revenue (decimal(31,2)).

    list_price: units sold valued at the product's current list price.
    paid_price: quantity x price paid.
    """
    if basis not in ("list_price", "paid_price"):
        raise ValueError("basis must be 'list_price' or 'paid_price'")
    lines = t.orderdetails
    if basis == "list_price":
        per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    else:
        per_product = lines.groupBy("product_id").agg(F.sum(line_cents()).alias("amount"))
    products = t.products.select("product_id", "supplier_id", "category_id", "price")
    joined = (
        per_product.join(products, "product_id")
        .join(t.suppliers.select("supplier_id", "supplier_name"), "supplier_id")
        .join(t.categories.select("category_id", "category_name"), "category_id")
    )
    amount = cents("price") * F.col("units") if basis == "list_price" else F.col("amount")
    return joined.groupBy("supplier_name", "category_name").agg(
        from_cents(F.sum(amount)).alias("total_revenue")
    )


def product_sales(t: Tables) -> DataFrame:
    """product_name, category_name, total_quantity_sold, total_revenue at the price paid.

    Products sharing a name within one category merge; unsold products are absent."""
    per_product = t.orderdetails.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(line_cents()).alias("revenue")
    )
    return (
        per_product.join(product_categories_dim(t), "product_id")
        .groupBy("product_name", "category_name")
        .agg(
            F.sum("units").cast("bigint").alias("total_quantity_sold"),
            from_cents(F.sum("revenue")).alias("total_revenue"),
        )
    )


def monthly_category_revenue(t: Tables) -> DataFrame:
    """category_id, category_name, month, revenue, units, orders per category and month.

    Lines are deduplicated by order_detail_id; lines of undated orders drop out."""
    lines = unique_lines(t.orderdetails).select(
        "order_id", "product_id", "quantity", "price_at_purchase"
    )
    orders = t.shop_orders.where(F.col("order_date").isNotNull()).select(
        "order_id", F.trunc("order_date", "month").alias("month")
    )
    dim = product_categories_dim(t).select("product_id", "category_id", "category_name")
    return (
        lines.join(orders, "order_id")
        .join(dim, "product_id")
        .groupBy("category_id", "category_name", "month")
        .agg(
            from_cents(F.sum(line_cents())).alias("revenue"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def daily_product_sales(t: Tables) -> DataFrame:
    """product_id, sale_date, units, revenue, line_count per product and order day.

    Product ids unknown to products are kept; NULL product ids and undated orders drop out."""
    lines = unique_lines(t.orderdetails).where(F.col("product_id").isNotNull())
    orders = t.shop_orders.where(F.col("order_date").isNotNull()).select(
        "order_id", F.col("order_date").alias("sale_date")
    )
    return (
        lines.join(orders, "order_id")
        .groupBy("product_id", "sale_date")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            from_cents(F.sum(line_cents())).alias("revenue"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )


def top_products_per_category(t: Tables, k: int = 5) -> DataFrame:
    """category_id, rank, product_id, product_name, revenue: the k best-selling products
    (revenue at the price paid) of each category; ties broken by product_id."""
    per_product = (
        unique_lines(t.orderdetails)
        .groupBy("product_id")
        .agg(F.sum(line_cents()).alias("revenue"))
        .where(F.col("revenue").isNotNull())
    )
    ranked = per_product.join(
        product_categories_dim(t).select("product_id", "product_name", "category_id"), "product_id"
    ).withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("category_id").orderBy(F.desc("revenue"), F.asc("product_id"))
        ),
    )
    return ranked.where(F.col("rank") <= k).select(
        "category_id", F.col("rank").cast("int"), "product_id", "product_name", from_cents("revenue").alias("revenue")
    )


def category_year_growth(t: Tables) -> DataFrame:
    """category_name, year, revenue, previous_revenue, growth_pct: year-over-year change
    of revenue at the price paid, for years whose previous year has a row."""
    annual = annual_category_revenue(t, "paid_price").where(F.col("year").isNotNull())
    w = Window.partitionBy("category_name").orderBy("year")
    with_prev = annual.select(
        "category_name",
        "year",
        F.col("annual_revenue").alias("revenue"),
        F.lag("year").over(w).alias("_prev_year"),
        F.lag("annual_revenue").over(w).alias("previous_revenue"),
    ).where(F.col("_prev_year") == F.col("year") - 1)
    growth = F.when(
        F.col("previous_revenue") != 0,
        (F.col("revenue") - F.col("previous_revenue")).cast("double")
        * F.lit(100.0)
        / F.col("previous_revenue").cast("double"),
    )
    return with_prev.select(
        "category_name", "year", "revenue", "previous_revenue", growth.alias("growth_pct")
    )


def basket_size_by_month(t: Tables) -> DataFrame:
    """month, baskets, lines, units, revenue, avg_lines_per_basket,
    avg_products_per_basket, avg_basket_value per order month, for merchandising.

    A basket is a dated order with at least one line; lines are deduplicated by
    order_detail_id. Lines are first reduced to one row per order, so each month's
    figures come from a small per-order table.
    """
    lines = t.orderdetails.where(F.col("order_id").isNotNull())
    per_order = (
        unique_lines_by_order(lines, tasks_for(lines))
        .join(t.shop_orders.where(F.col("order_date").isNotNull()).select("order_id", "order_date"), "order_id")
        .groupBy("order_id", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("product_id").alias("products"),
            F.sum("quantity").alias("units"),
            F.sum(line_cents()).alias("revenue"),
        )
    )
    per_month = per_order.groupBy("month").agg(
        F.count(F.lit(1)).alias("baskets"),
        F.sum("lines").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.avg("products").alias("avg_products_per_basket"),
    )
    return per_month.select(
        "month",
        "baskets",
        F.col("lines").cast("bigint"),
        "units",
        from_cents("revenue").alias("revenue"),
        (F.col("lines") / F.col("baskets")).alias("avg_lines_per_basket"),
        "avg_products_per_basket",
        F.round(from_cents("revenue", 38) / F.col("baskets"), 2).cast("decimal(31,2)").alias("avg_basket_value"),
    )


def revenue_rollup(t: Tables) -> DataFrame:
    """Units, revenue at the price paid and orders per product (level 3), supplier and
    category (2), supplier (1) and in all (0). Columns that a level sums over are NULL; the
    level tells them from products without a supplier or category. Without lines there are
    no rows."""
    keys = ["supplier_id", "category_id", "product_id"]
    tasks = tasks_for(t.orderdetails)
    sold = unique_lines_by_order(t.orderdetails, tasks).join(t.products.select(*keys), "product_id").repartition(tasks, "order_id")
    # With an order's lines sorted by the keys, the first line of each group counts the order for it.
    before = F.lag(F.struct(*keys)).over(Window.partitionBy("order_id").orderBy(*keys))
    first = [F.col("before").isNull()]
    for key in keys:
        first.append(first[-1] | ~F.col(f"before.{key}").eqNullSafe(F.col(key)))
    orders = {f"orders{level}": (new & F.col("order_id").isNotNull()).cast("bigint") for level, new in enumerate(first)}
    level = F.lit(3) - F.bit_count(F.grouping_id())
    rolled = sold.withColumn("before", before).withColumns(orders).rollup(*keys).agg(
        level.alias("level"),
        F.sum("quantity").alias("units"),
        from_cents(F.sum(line_cents())).alias("revenue"),
        F.array(*(F.sum(name) for name in orders)).alias("orders"),
    ).withColumn("order_count", F.col("orders")[F.col("level")])
    return rolled.select("level", *keys, "units", "revenue", "order_count")


MONTHLY_CATEGORY_REVENUE_SQL = """
WITH lines AS (SELECT DISTINCT ON (order_detail_id) * FROM orderdetails)
SELECT c.category_id, c.category_name, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CAST(sum(l.quantity * l.price_at_purchase) AS DECIMAL(31,2)) AS revenue,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       count(DISTINCT l.order_id) AS orders
FROM lines l
JOIN shop_orders o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
JOIN categories c ON p.category_id = c.category_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2, 3
"""

DAILY_PRODUCT_SALES_SQL = """
WITH lines AS (SELECT DISTINCT ON (order_detail_id) * FROM orderdetails)
SELECT l.product_id, o.order_date AS sale_date,
       CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.quantity * l.price_at_purchase) AS DECIMAL(31,2)) AS revenue,
       count(*) AS line_count
FROM lines l JOIN shop_orders o ON l.order_id = o.order_id
WHERE l.product_id IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH lines AS (SELECT DISTINCT ON (order_detail_id) * FROM orderdetails),
per_product AS (
  SELECT product_id, CAST(sum(quantity * price_at_purchase) AS DECIMAL(31,2)) AS revenue
  FROM lines GROUP BY 1),
ranked AS (
  SELECT p.category_id, pp.product_id, p.product_name, pp.revenue,
         row_number() OVER (PARTITION BY p.category_id ORDER BY pp.revenue DESC, pp.product_id) AS rank
  FROM per_product pp
  JOIN products p ON pp.product_id = p.product_id
  JOIN categories c ON p.category_id = c.category_id
  WHERE pp.revenue IS NOT NULL)
SELECT category_id, CAST(rank AS INTEGER) AS rank, product_id, product_name, revenue
FROM ranked WHERE rank <= 5
"""

CATEGORY_YEAR_GROWTH_SQL = """
WITH annual AS (
  SELECT c.category_name, CAST(year(o.order_date) AS INTEGER) AS year,
         CAST(sum(od.quantity * od.price_at_purchase) AS DECIMAL(31,2)) AS revenue
  FROM orderdetails od
  JOIN shop_orders o ON od.order_id = o.order_id
  JOIN products p ON od.product_id = p.product_id
  JOIN categories c ON p.category_id = c.category_id
  GROUP BY 1, 2)
SELECT a.category_name, a.year, a.revenue, b.revenue AS previous_revenue,
       CASE WHEN b.revenue <> 0 THEN 100.0 * CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END
         AS growth_pct
FROM annual a JOIN annual b ON a.category_name = b.category_name AND b.year = a.year - 1
WHERE a.year IS NOT NULL
"""

BASKET_SIZE_BY_MONTH_SQL = """
WITH lines AS (SELECT DISTINCT ON (order_detail_id) * FROM orderdetails),
per_order AS (
  SELECT l.order_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(*) AS lines,
         count(DISTINCT l.product_id) AS products, sum(l.quantity) AS units,
         sum(l.quantity * l.price_at_purchase) AS revenue
  FROM lines l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE o.order_date IS NOT NULL
  GROUP BY 1, 2)
SELECT month, count(*) AS baskets, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(units) AS BIGINT) AS units,
       CAST(sum(revenue) AS DECIMAL(31,2)) AS revenue,
       sum(lines) / count(*) AS avg_lines_per_basket,
       avg(products) AS avg_products_per_basket,
       CAST(round(sum(revenue) / count(*), 2) AS DECIMAL(31,2)) AS avg_basket_value
FROM per_order GROUP BY 1
"""

# Each level as a query of its own.
REVENUE_ROLLUP_SQL = """
WITH sold AS (
  SELECT l.order_id, l.quantity, l.quantity * l.price_at_purchase AS paid, p.product_id, p.category_id, p.supplier_id
  FROM (SELECT DISTINCT ON (order_detail_id) * FROM orderdetails) l JOIN products p ON l.product_id = p.product_id)
SELECT 3 AS level, supplier_id, category_id, product_id, CAST(sum(quantity) AS BIGINT) AS units, sum(paid) AS revenue, count(DISTINCT order_id) AS order_count
FROM sold GROUP BY ALL
UNION ALL SELECT 2, supplier_id, category_id, NULL, CAST(sum(quantity) AS BIGINT), sum(paid), count(DISTINCT order_id) FROM sold GROUP BY ALL
UNION ALL SELECT 1, supplier_id, NULL, NULL, CAST(sum(quantity) AS BIGINT), sum(paid), count(DISTINCT order_id) FROM sold GROUP BY ALL
UNION ALL SELECT 0, NULL, NULL, NULL, CAST(sum(quantity) AS BIGINT), sum(paid), count(DISTINCT order_id) FROM sold
"""
