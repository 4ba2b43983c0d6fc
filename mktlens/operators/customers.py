"""Customer behaviour, retention, cohorts and lifetime value.

Orders are large and skewed (one guest account can place a tenth of them), so
every report that pairs orders with customers first rolls orders up to one row
per customer (:func:`customer_rollup`). Partial aggregation on the map side
absorbs the skew, and the join that follows pairs one row with one row per
customer. Reports by customer attribute (channel, segment, country) then
aggregate the joined rollup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mktlens.functions import sqltext as S
from mktlens.functions.measures import WHOLE, pct_of, round_div, round_half_up, units
from mktlens.operators.derive import DEFAULT_AS_OF, as_date


def customer_rollup(orders: DataFrame) -> DataFrame:
    """One row per CustomerID with order count, exact revenue and margin sums, dates and returns."""
    return orders.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("Orders"),
        F.sum("Revenue").alias("RevenueSum"),
        F.sum("Margin").alias("MarginSum"),
        F.min("OrderDate").alias("FirstOrderDate"),
        F.max("OrderDate").alias("LastOrderDate"),
        F.count_if(F.col("IsReturn")).alias("Returns"),
    )


def _with_rollup(customers: DataFrame, rollup: DataFrame, how: str = "left") -> DataFrame:
    return customers.join(rollup, "CustomerID", how)


def _by_attribute(customers: DataFrame, rollup: DataFrame, keys, value_name: str, freq_name: str) -> DataFrame:
    rev = F.sum("RevenueSum")
    orders = F.sum(F.coalesce(F.col("Orders"), F.lit(0)))
    return (
        _with_rollup(customers, rollup)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("Customers"),
            orders.alias("TotalOrders"),
            rev.alias("_rev"),
        )
        .select(
            *keys,
            "Customers",
            "TotalOrders",
            round_half_up("_rev", 2).alias("TotalRevenue"),
            round_div(units("_rev", 2), F.col("TotalOrders") * 100, 2).alias("AvgOrderValue"),
            round_div(units("_rev", 2), F.col("Customers") * 100, 2).alias(value_name),
            round_div(F.col("TotalOrders"), F.col("Customers"), 2).alias(freq_name),
        )
    )


def revenue_by_channel(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """By acquisition channel, counting customers who never ordered."""
    out = _by_attribute(customers, customer_rollup(orders), ["AcqChannel"], "RevenuePerCustomer", "OrdersPerCustomer")
    return out.orderBy(F.desc("TotalRevenue"), "AcqChannel")


def segment_performance(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """By segment, non-buyers included: customers, orders, revenue, order value, CLV estimate, orders per customer."""
    out = _by_attribute(customers, customer_rollup(orders), ["Segment"], "CLV_Estimate", "AvgOrders")
    return out.orderBy(F.desc("TotalRevenue"), "Segment")


def clv_by_segment_channel(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Historic lifetime value (revenue per customer) by segment and channel."""
    out = _by_attribute(customers, customer_rollup(orders), ["Segment", "AcqChannel"], "CLV", "PurchaseFreq")
    return out.select(
        "Segment", "AcqChannel", "Customers", "TotalRevenue", "CLV", "AvgOrderValue", "PurchaseFreq"
    ).orderBy(F.desc("CLV"), "Segment", "AcqChannel")


def channel_profile(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Exploratory profile by channel: sums over no orders are 0, not NULL; NULL channel left out."""
    rollup = customer_rollup(orders)
    agg = (
        _with_rollup(customers.where(F.col("AcqChannel").isNotNull()), rollup)
        .groupBy("AcqChannel")
        .agg(
            F.count(F.lit(1)).alias("Customers"),
            F.sum(F.coalesce(F.col("Orders"), F.lit(0))).alias("Orders"),
            F.coalesce(F.sum("RevenueSum"), F.lit(0)).alias("_rev"),
            F.coalesce(F.sum("MarginSum"), F.lit(0)).alias("_margin"),
        )
    )
    return agg.select(
        "AcqChannel",
        "Customers",
        "Orders",
        round_half_up("_rev", 2).alias("TotalRevenue"),
        round_div(units("_rev", 2), F.col("Orders") * 100, 2).alias("AvgOrderValue"),
        round_half_up("_margin", 2).alias("TotalMargin"),
        round_div(units("_rev", 2), F.col("Customers") * 100, 2).alias("CLV"),
        round_div(F.col("Orders"), F.col("Customers"), 2).alias("OrdersPerCust"),
    ).orderBy(F.desc("TotalRevenue"), "AcqChannel")


# Segment health classes for charts.
HEALTH_CLASSES = {"Champion": "Champion", "Loyal": "Loyal", "New": "New or Potential", "Potential": "New or Potential"}


def segment_health(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Exact revenue and customers per segment with a health class for charts."""
    agg = (
        _with_rollup(customers, customer_rollup(orders))
        .groupBy("Segment")
        .agg(
            F.coalesce(F.sum("RevenueSum"), F.lit(0)).cast("decimal(28,2)").alias("TotalRevenue"),
            F.count(F.lit(1)).alias("Customers"),
        )
    )
    mapping = F.create_map(*[x for k, v in HEALTH_CLASSES.items() for x in (F.lit(k), F.lit(v))])
    return agg.select(
        "Segment",
        "TotalRevenue",
        "Customers",
        F.coalesce(F.try_element_at(mapping, F.col("Segment")), F.lit("Other")).alias("HealthClass"),
    ).orderBy("TotalRevenue", "Segment")


def platform_category_sales(orders: DataFrame, products: DataFrame) -> DataFrame:
    """By sales channel and product category; orders of unknown products drop out.

    Orders are first totalled per (Platform, ProductID), so the join to the
    catalogue moves at most channels x products rows.
    """
    per = orders.groupBy("Platform", "ProductID").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Revenue").alias("rev"), F.sum("Margin").alias("margin")
    )
    agg = (
        per.join(products.select("ProductID", "Category"), "ProductID", "inner")
        .groupBy("Platform", "Category")
        .agg(F.sum("n").alias("Orders"), F.sum("rev").alias("_rev"), F.sum("margin").alias("_margin"))
    )
    return agg.select(
        "Platform",
        "Category",
        "Orders",
        round_half_up("_rev", 2).alias("TotalRevenue"),
        round_div(units("_rev", 2), F.col("Orders") * 100, 2).alias("AvgOrderValue"),
        round_half_up("_margin", 2).alias("TotalMargin"),
        round_div(units("_margin", 2) * 100, units("_rev", 2), 1).alias("MarginPct"),
    ).orderBy(F.desc("TotalRevenue"), "Platform", "Category")


def new_vs_returning(orders: DataFrame) -> DataFrame:
    """Orders on a customer's first order day are 'New Customer', later ones 'Returning Customer'.

    Orders are totalled per (customer, day) first; the first day per customer
    is then a window over at most one row per day, so a customer with a huge
    number of orders never forms a large window partition.
    """
    daily = orders.groupBy("CustomerID", "OrderDate").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Revenue").alias("rev")
    )
    first = F.min("OrderDate").over(Window.partitionBy("CustomerID"))
    typed = daily.withColumn(
        "CustomerType", F.when(F.col("OrderDate") == first, "New Customer").otherwise("Returning Customer")
    )
    agg = typed.groupBy("CustomerType").agg(
        F.sum("n").alias("Orders"), F.sum("rev").alias("_rev"), F.count_distinct("CustomerID").alias("UniqueCustomers")
    )
    return agg.select(
        "CustomerType",
        "Orders",
        round_half_up("_rev", 2).alias("TotalRevenue"),
        round_div(units("_rev", 2), F.col("Orders") * 100, 2).alias("AvgOrderValue"),
        "UniqueCustomers",
    )


def monthly_order_trend(orders: DataFrame) -> DataFrame:
    """Per month: orders, buyers, revenue, order value, margin, returns and return rate."""
    agg = orders.groupBy(F.date_format("OrderDate", "yyyy-MM").alias("YearMonth")).agg(
        F.count(F.lit(1)).alias("Orders"),
        F.count_distinct("CustomerID").alias("UniqueCustomers"),
        F.sum("Revenue").alias("_rev"),
        F.sum("Margin").alias("_margin"),
        F.count_if(F.col("IsReturn")).alias("Returns"),
    )
    return agg.select(
        "YearMonth",
        "Orders",
        "UniqueCustomers",
        round_half_up("_rev", 2).alias("Revenue"),
        round_div(units("_rev", 2), F.col("Orders") * 100, 2).alias("AvgOrderValue"),
        round_half_up("_margin", 2).alias("TotalMargin"),
        "Returns",
        pct_of("Returns", "Orders", 1).alias("ReturnRate_Pct"),
    ).orderBy("YearMonth")


def approx_monthly_unique_customers(purchases: DataFrame, size: int = 14) -> DataFrame:
    """Per month: exact distinct orders and an approximate distinct-buyer count.

    Buyers are counted with a theta sketch of 2**``size`` values, merged across
    tasks. It is exact until it is full; beyond, its relative standard error is
    below 1%.
    """
    orders = purchases.dropDuplicates(["OrderID"]).select(F.date_format("OrderDate", "yyyy-MM").alias("YearMonth"), "CustomerID")
    return orders.groupBy("YearMonth").agg(
        F.count(F.lit(1)).alias("Orders"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("CustomerID", size)), F.lit(0)).cast("long").alias("UniqueCustomers"),
    )


def acquisition_cohorts(customers: DataFrame) -> DataFrame:
    """New customers, subscribers and mean age per join month and acquisition channel."""
    return (
        customers.groupBy(F.date_format("JoinDate", "yyyy-MM").alias("CohortMonth"), "AcqChannel")
        .agg(
            F.count(F.lit(1)).alias("NewCustomers"),
            F.count_if(F.col("IsSubscribed")).alias("Subscribed"),
            round_div(F.sum("Age"), F.count("Age"), 1).alias("AvgAge"),
        )
        .orderBy("CohortMonth", "AcqChannel")
    )


# Order-count bands: (label, lowest count, highest count or None).
ORDER_BANDS = (("1 Order", 1, 1), ("2-3 Orders", 2, 3), ("4-6 Orders", 4, 6), ("7+ Orders", 7, None))


def repeat_purchase_bands(purchases: DataFrame) -> DataFrame:
    """Buyers by order-count band with each band's share of all buyers."""
    per = purchases.dropDuplicates(["OrderID"]).groupBy("CustomerID").agg(F.count(F.lit(1)).alias("n"))
    label = None
    low = None
    for name, lo, hi in ORDER_BANDS:
        cond = (F.col("n") >= lo) if hi is None else F.col("n").between(lo, hi)
        label = F.when(cond, name) if label is None else label.when(cond, name)
        low = F.when(cond, lo) if low is None else low.when(cond, lo)
    bands = per.groupBy(label.alias("OrderBand"), low.alias("_low")).agg(F.count(F.lit(1)).alias("Customers"))
    total = bands.agg(F.sum("Customers").alias("_all"))
    return (
        bands.crossJoin(F.broadcast(total))
        .select("OrderBand", "Customers", pct_of("Customers", "_all", 1).alias("SharePct"), "_low")
        .orderBy("_low")
        .drop("_low")
    )


def last_order_dates(purchases: DataFrame) -> DataFrame:
    """The latest OrderDate per CustomerID."""
    return purchases.groupBy("CustomerID").agg(F.max("OrderDate").alias("LastOrderDate"))


def churn_indicator(customers: DataFrame, purchases: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90, by=("Segment", "AcqChannel")) -> DataFrame:
    """Share of customers at risk: no order, or last order more than ``days`` before ``as_of``."""
    last = last_order_dates(purchases)
    cutoff = F.date_sub(as_date(as_of), days)
    at_risk = F.col("LastOrderDate").isNull() | (F.col("LastOrderDate") < cutoff)
    agg = (
        customers.join(last, "CustomerID", "left")
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("TotalCustomers"), F.count_if(at_risk).alias("AtRiskCustomers"))
    )
    return agg.select(
        *by, "TotalCustomers", "AtRiskCustomers", pct_of("AtRiskCustomers", "TotalCustomers", 1).alias("ChurnRate_Pct")
    ).orderBy(F.desc("ChurnRate_Pct"), *by)


def churn_by_segment(customers: DataFrame, purchases: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Share of customers at churn risk by segment alone."""
    return churn_indicator(customers, purchases, as_of, days, by=("Segment",))


def top_customers(customers: DataFrame, orders: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` customers with the greatest lifetime revenue, ties to the smaller CustomerID."""
    joined = _with_rollup(customers, customer_rollup(orders), "inner")
    return (
        joined.orderBy(F.desc("RevenueSum"), "CustomerID")
        .limit(n)
        .select(
            "CustomerID",
            "Segment",
            "Country",
            "AcqChannel",
            "JoinDate",
            F.col("Orders").alias("TotalOrders"),
            round_half_up("RevenueSum", 2).alias("LifetimeRevenue"),
            round_div(units("RevenueSum", 2), F.col("Orders") * 100, 2).alias("AvgOrderValue"),
            "LastOrderDate",
        )
    )


def revenue_by_country(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Buyers only: customers, orders, revenue, order value and margin by country."""
    agg = (
        _with_rollup(customers, customer_rollup(orders), "inner")
        .groupBy("Country", "CountryCode")
        .agg(
            F.count(F.lit(1)).alias("Customers"),
            F.sum("Orders").alias("Orders"),
            F.sum("RevenueSum").alias("_rev"),
            F.sum("MarginSum").alias("_margin"),
        )
    )
    return agg.select(
        "Country",
        "CountryCode",
        "Customers",
        "Orders",
        round_half_up("_rev", 2).alias("TotalRevenue"),
        round_div(units("_rev", 2), F.col("Orders") * 100, 2).alias("AvgOrderValue"),
        round_half_up("_margin", 2).alias("TotalMargin"),
    ).orderBy(F.desc("TotalRevenue"), "Country")


def category_segment_revenue(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and revenue by product category and customer segment.

    Orders are joined to the catalogue and totalled per (customer, category)
    before meeting the customers table, so a heavy buyer adds one row per
    category to that join.
    """
    per = (
        orders.join(products.select("ProductID", "Category"), "ProductID", "inner")
        .groupBy("CustomerID", "Category")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("Revenue").alias("rev"))
    )
    agg = (
        per.join(customers.select("CustomerID", "Segment"), "CustomerID", "inner")
        .groupBy("Category", "Segment")
        .agg(F.sum("n").alias("Orders"), F.sum("rev").alias("_rev"))
    )
    return agg.select("Category", "Segment", "Orders", round_half_up("_rev", 2).alias("Revenue"))


def cohort_activity(customers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Active customers and share of cohort by join month and whole months since joining."""
    active = purchases.select(
        "CustomerID", (F.year("OrderDate") * 12 + F.month("OrderDate")).alias("om")
    ).distinct()
    cust = customers.select(
        "CustomerID",
        F.date_format("JoinDate", "yyyy-MM").alias("CohortMonth"),
        (F.year("JoinDate") * 12 + F.month("JoinDate")).alias("jm"),
    )
    sizes = cust.groupBy("CohortMonth").agg(F.count(F.lit(1)).alias("CohortSize"))
    agg = (
        active.join(cust, "CustomerID", "inner")
        .groupBy("CohortMonth", (F.col("om") - F.col("jm")).cast("long").alias("MonthsSinceJoin"))
        .agg(F.count(F.lit(1)).alias("ActiveCustomers"))
    )
    return agg.join(sizes, "CohortMonth", "inner").select(
        "CohortMonth",
        "MonthsSinceJoin",
        "ActiveCustomers",
        "CohortSize",
        pct_of("ActiveCustomers", "CohortSize", 1).alias("ActiveSharePct"),
    )


def customer_kpis(customers: DataFrame, orders: DataFrame, convert: float = 0.1) -> DataFrame:
    """Order value, lifetime value, one-order and subscribed shares, and the one-order upside."""
    rollup = customer_rollup(orders)
    all_orders = orders.agg(F.sum("Revenue").alias("_all_rev"), F.count(F.lit(1)).alias("_all_n"))
    cust = _with_rollup(customers, rollup).agg(
        F.count(F.lit(1)).alias("Customers"),
        F.sum("RevenueSum").alias("_cust_rev"),
        F.count_if(F.col("Orders") == 1).alias("_one"),
        F.count_if(F.col("IsSubscribed")).alias("_sub"),
    )
    conv = int(round(convert * 10**6))
    j = cust.crossJoin(all_orders)
    aov_units = units("_all_rev", 2)
    return j.select(
        "Customers",
        round_div(aov_units, F.col("_all_n") * 100, 2).alias("AvgOrderValue"),
        round_div(F.coalesce(units("_cust_rev", 2), F.lit(0).cast(WHOLE)), F.col("Customers") * 100, 2).alias("LTV"),
        pct_of("_one", "Customers", 1).alias("OneOrderSharePct"),
        pct_of("_sub", "Customers", 1).alias("SubscribedSharePct"),
        round_div(aov_units * F.col("_one") * conv, F.col("_all_n") * 100 * 10**6, 2).alias("Upside"),
    )


def second_order_paths(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """What buyers order second, and how soon, by the category of their first order.

    Only each buyer's first two orders matter. The rank limit lets Spark drop all
    others inside every task, before the shuffle, so a buyer with very many
    orders sends two rows per task. Equal ranks are copies of one order.
    """
    order = Window.partitionBy("CustomerID").orderBy("OrderDate", "OrderID")
    early = (
        purchases.select("CustomerID", "OrderID", "OrderDate", "ProductID")
        .withColumn("nth", F.dense_rank().over(order))
        .where("nth <= 2")
        .join(products.select("ProductID", "Category"), "ProductID", "left")
    )
    step = F.struct("OrderDate", "Category")
    buyers = early.groupBy("CustomerID").agg(
        F.max(F.when(F.col("nth") == 1, step)).alias("first"), F.max(F.when(F.col("nth") == 2, step)).alias("next")
    )
    paths = buyers.groupBy(
        F.col("first.Category").alias("FirstCategory"), F.col("next.Category").alias("NextCategory"), F.col("next").isNotNull().alias("again")
    ).agg(F.count(F.lit(1)).alias("Customers"), F.sum(F.datediff("next.OrderDate", "first.OrderDate")).alias("days"))
    starters = F.sum("Customers").over(Window.partitionBy("FirstCategory"))
    return paths.withColumn("starters", starters).where("again").select(
        "FirstCategory",
        "NextCategory",
        "Customers",
        pct_of("Customers", "starters", 1).alias("SharePct"),
        round_div("days", "Customers", 1).alias("AvgDaysToNext"),
    )


def revenue_restatement(purchases: DataFrame) -> DataFrame:
    """How complete each month's revenue was, month by month, as its late orders arrived.

    MonthsLate counts calendar months from an order's month to the UTC month in
    which it was loaded.
    """
    loaded = F.date_from_unix_date(F.floor(F.unix_micros("LoadedAt") / F.lit(86_400_000_000)).cast("int"))
    late = (F.year(loaded) - F.year("OrderDate")) * 12 + F.month(loaded) - F.month("OrderDate")
    per = (
        purchases.select("OrderID", "OrderDate", "Quantity", "UnitPrice", "LoadedAt")
        .distinct()
        .groupBy(F.date_format("OrderDate", "yyyy-MM").alias("OrderMonth"), late.cast("long").alias("MonthsLate"))
        .agg(F.count(F.lit(1)).alias("Orders"), F.sum(F.col("Quantity") * F.col("UnitPrice")).cast("decimal(28,2)").alias("Revenue"))
    )
    # a few rows per month by now
    month = Window.partitionBy("OrderMonth")
    arrived = month.orderBy("MonthsLate").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(
        "*", F.sum("Revenue").over(arrived).cast("decimal(28,2)").alias("RevenueToDate"), F.sum("Revenue").over(month).alias("whole")
    ).withColumn("CompletePct", pct_of(units("RevenueToDate", 2), units("whole", 2), 1)).drop("whole")


# ---------------------------------------------------------------------------
# The same reports in plain SQL over the raw tables.

_O = S.with_ctes(S.ORDERS_CTE)
_CO = S.with_ctes(S.ORDERS_CTE, """co AS (
  SELECT c.*, o.OrderID, o.Revenue, o.Margin, o.OrderDate, o.IsReturn
  FROM customers c LEFT JOIN orders_c o ON c.CustomerID = o.CustomerID
)""")

_REV = "CAST(sum(Revenue) AS DOUBLE)"
_AOV = S.mean("Revenue", 2, 2)


def _by_attr_sql(keys: str, value: str, freq: str, order: str) -> str:
    return _CO + f"""
SELECT {keys}, count(DISTINCT CustomerID) AS Customers, count(OrderID) AS TotalOrders, {_REV} AS TotalRevenue,
       {_AOV} AS AvgOrderValue, {S.rdiv(f"sum({S.units('Revenue', 2)})", 'count(DISTINCT CustomerID) * 100', 2)} AS {value},
       {S.rdiv('count(OrderID)', 'count(DISTINCT CustomerID)', 2)} AS {freq}
FROM co GROUP BY {keys} ORDER BY {order} DESC
"""


REVENUE_BY_CHANNEL_SQL = _by_attr_sql("AcqChannel", "RevenuePerCustomer", "OrdersPerCustomer", "TotalRevenue")
SEGMENT_PERFORMANCE_SQL = _by_attr_sql("Segment", "CLV_Estimate", "AvgOrders", "TotalRevenue")
CLV_BY_SEGMENT_CHANNEL_SQL = _CO + f"""
SELECT Segment, AcqChannel, count(DISTINCT CustomerID) AS Customers, {_REV} AS TotalRevenue,
       {S.rdiv(f"sum({S.units('Revenue', 2)})", 'count(DISTINCT CustomerID) * 100', 2)} AS CLV, {_AOV} AS AvgOrderValue,
       {S.rdiv('count(OrderID)', 'count(DISTINCT CustomerID)', 2)} AS PurchaseFreq
FROM co GROUP BY Segment, AcqChannel ORDER BY CLV DESC
"""

CHANNEL_PROFILE_SQL = _CO + f"""
SELECT AcqChannel, count(DISTINCT CustomerID) AS Customers, count(OrderID) AS Orders,
       CAST(coalesce(sum(Revenue), 0) AS DOUBLE) AS TotalRevenue, {_AOV} AS AvgOrderValue,
       CAST(coalesce(sum(Margin), 0) AS DOUBLE) AS TotalMargin,
       {S.rdiv(f"coalesce(sum({S.units('Revenue', 2)}), 0)", 'count(DISTINCT CustomerID) * 100', 2)} AS CLV,
       {S.rdiv('count(OrderID)', 'count(DISTINCT CustomerID)', 2)} AS OrdersPerCust
FROM co WHERE AcqChannel IS NOT NULL GROUP BY AcqChannel ORDER BY TotalRevenue DESC
"""

SEGMENT_HEALTH_SQL = _CO + """
SELECT Segment, CAST(coalesce(sum(Revenue), 0) AS DECIMAL(28,2)) AS TotalRevenue, count(DISTINCT CustomerID) AS Customers,
       CASE WHEN Segment = 'Champion' THEN 'Champion' WHEN Segment = 'Loyal' THEN 'Loyal'
            WHEN Segment IN ('New', 'Potential') THEN 'New or Potential' ELSE 'Other' END AS HealthClass
FROM co GROUP BY Segment ORDER BY TotalRevenue
"""

PLATFORM_CATEGORY_SALES_SQL = _O + f"""
SELECT o.Platform, p.Category, count(*) AS Orders, {_REV} AS TotalRevenue, {_AOV} AS AvgOrderValue,
       CAST(sum(Margin) AS DOUBLE) AS TotalMargin,
       {S.rdiv(f"sum({S.units('Margin', 2)}) * 100", f"sum({S.units('Revenue', 2)})", 1)} AS MarginPct
FROM orders_c o JOIN products p ON o.ProductID = p.ProductID
GROUP BY o.Platform, p.Category ORDER BY TotalRevenue DESC
"""

NEW_VS_RETURNING_SQL = _O + f""",
t AS (
  SELECT CASE WHEN OrderDate = min(OrderDate) OVER (PARTITION BY CustomerID) THEN 'New Customer' ELSE 'Returning Customer' END AS CustomerType,
         CustomerID, Revenue
  FROM orders_c
)
SELECT CustomerType, count(*) AS Orders, {_REV} AS TotalRevenue, {_AOV} AS AvgOrderValue,
       count(DISTINCT CustomerID) AS UniqueCustomers
FROM t GROUP BY CustomerType
"""

MONTHLY_ORDER_TREND_SQL = _O + f"""
SELECT strftime(OrderDate, '%Y-%m') AS YearMonth, count(*) AS Orders, count(DISTINCT CustomerID) AS UniqueCustomers,
       {_REV} AS Revenue, {_AOV} AS AvgOrderValue, CAST(sum(Margin) AS DOUBLE) AS TotalMargin,
       count(*) FILTER (WHERE IsReturn) AS Returns, {S.pct('count(*) FILTER (WHERE IsReturn)', 'count(*)', 1)} AS ReturnRate_Pct
FROM orders_c GROUP BY 1 ORDER BY 1
"""

ACQUISITION_COHORTS_SQL = f"""
SELECT strftime(JoinDate, '%Y-%m') AS CohortMonth, AcqChannel, count(*) AS NewCustomers,
       count(*) FILTER (WHERE IsSubscribed) AS Subscribed, {S.rdiv('sum(Age)', 'count(Age)', 1)} AS AvgAge
FROM customers GROUP BY 1, 2 ORDER BY 1
"""

REPEAT_PURCHASE_BANDS_SQL = f"""
WITH per AS (SELECT CustomerID, count(DISTINCT OrderID) AS n FROM purchases GROUP BY CustomerID),
b AS (
  SELECT CASE WHEN n = 1 THEN '1 Order' WHEN n BETWEEN 2 AND 3 THEN '2-3 Orders'
              WHEN n BETWEEN 4 AND 6 THEN '4-6 Orders' ELSE '7+ Orders' END AS OrderBand,
         min(n) AS low, count(*) AS Customers
  FROM per GROUP BY 1
)
SELECT OrderBand, Customers, {S.pct('Customers', '(SELECT sum(Customers) FROM b)', 1)} AS SharePct
FROM b ORDER BY low
"""


def _churn_sql(keys: str) -> str:
    return f"""
WITH last AS (SELECT CustomerID, max(OrderDate) AS LastOrderDate FROM purchases GROUP BY CustomerID),
r AS (
  SELECT c.*, (l.LastOrderDate IS NULL OR l.LastOrderDate < DATE '2026-06-30' - INTERVAL 90 DAY) AS AtRisk
  FROM customers c LEFT JOIN last l ON c.CustomerID = l.CustomerID
)
SELECT {keys}, count(*) AS TotalCustomers, count(*) FILTER (WHERE AtRisk) AS AtRiskCustomers,
       {S.pct('count(*) FILTER (WHERE AtRisk)', 'count(*)', 1)} AS ChurnRate_Pct
FROM r GROUP BY {keys} ORDER BY ChurnRate_Pct DESC
"""


CHURN_INDICATOR_SQL = _churn_sql("Segment, AcqChannel")
CHURN_BY_SEGMENT_SQL = _churn_sql("Segment")

TOP_CUSTOMERS_SQL = _O + f"""
SELECT c.CustomerID, any_value(c.Segment) AS Segment, any_value(c.Country) AS Country, any_value(c.AcqChannel) AS AcqChannel,
       any_value(c.JoinDate) AS JoinDate, count(*) AS TotalOrders, {_REV} AS LifetimeRevenue, {_AOV} AS AvgOrderValue,
       max(o.OrderDate) AS LastOrderDate
FROM orders_c o JOIN customers c ON o.CustomerID = c.CustomerID
GROUP BY c.CustomerID ORDER BY sum(Revenue) DESC, c.CustomerID LIMIT 50
"""

REVENUE_BY_COUNTRY_SQL = _O + f"""
SELECT c.Country, c.CountryCode, count(DISTINCT c.CustomerID) AS Customers, count(*) AS Orders,
       {_REV} AS TotalRevenue, {_AOV} AS AvgOrderValue, CAST(sum(Margin) AS DOUBLE) AS TotalMargin
FROM orders_c o JOIN customers c ON o.CustomerID = c.CustomerID
GROUP BY c.Country, c.CountryCode ORDER BY TotalRevenue DESC
"""

CATEGORY_SEGMENT_REVENUE_SQL = _O + f"""
SELECT p.Category, c.Segment, count(*) AS Orders, {_REV} AS Revenue
FROM orders_c o JOIN products p ON o.ProductID = p.ProductID JOIN customers c ON o.CustomerID = c.CustomerID
GROUP BY p.Category, c.Segment
"""

COHORT_ACTIVITY_SQL = f"""
WITH cust AS (SELECT CustomerID, strftime(JoinDate, '%Y-%m') AS CohortMonth, year(JoinDate) * 12 + month(JoinDate) AS jm FROM customers),
sizes AS (SELECT CohortMonth, count(*) AS CohortSize FROM cust GROUP BY CohortMonth),
act AS (
  SELECT c.CohortMonth, CAST(year(p.OrderDate) * 12 + month(p.OrderDate) - c.jm AS BIGINT) AS MonthsSinceJoin,
         count(DISTINCT p.CustomerID) AS ActiveCustomers
  FROM purchases p JOIN cust c ON p.CustomerID = c.CustomerID GROUP BY 1, 2
)
SELECT a.CohortMonth, a.MonthsSinceJoin, a.ActiveCustomers, s.CohortSize,
       {S.pct('a.ActiveCustomers', 's.CohortSize', 1)} AS ActiveSharePct
FROM act a JOIN sizes s ON a.CohortMonth = s.CohortMonth
"""

CUSTOMER_KPIS_SQL = _O + f""",
per AS (SELECT CustomerID, count(*) AS n, sum(Revenue) AS rev FROM orders_c GROUP BY CustomerID),
c AS (
  SELECT count(*) AS Customers, sum(p.rev) AS cust_rev, count(*) FILTER (WHERE p.n = 1) AS one,
         count(*) FILTER (WHERE c.IsSubscribed) AS sub
  FROM customers c LEFT JOIN per p ON c.CustomerID = p.CustomerID
),
a AS (SELECT sum(Revenue) AS all_rev, count(*) AS all_n FROM orders_c)
SELECT Customers, {S.rdiv(S.units('all_rev', 2), 'all_n * 100', 2)} AS AvgOrderValue,
       {S.rdiv(f"coalesce({S.units('cust_rev', 2)}, 0)", 'Customers * 100', 2)} AS LTV,
       {S.pct('one', 'Customers', 1)} AS OneOrderSharePct, {S.pct('sub', 'Customers', 1)} AS SubscribedSharePct,
       {S.rdiv(S.units('all_rev', 2) + ' * one * 100000', 'all_n * 100 * 1000000', 2)} AS Upside
FROM c, a
"""


def revenue_by_year_month(orders: DataFrame) -> DataFrame:
    """Orders, exact revenue and unrounded mean order value by calendar year and month."""
    return (
        orders.groupBy(F.year("OrderDate").cast("long").alias("Year"), F.month("OrderDate").cast("long").alias("Month"))
        .agg(
            F.count(F.lit(1)).alias("Orders"),
            F.sum("Revenue").cast("decimal(28,2)").alias("Revenue"),
            (F.sum("Revenue").cast("double") / F.count(F.lit(1))).alias("AOV"),
        )
        .orderBy("Year", "Month")
    )


REVENUE_BY_YEAR_MONTH_SQL = _O + """
SELECT CAST(year(OrderDate) AS BIGINT) AS Year, CAST(month(OrderDate) AS BIGINT) AS Month, count(*) AS Orders,
       CAST(sum(Revenue) AS DECIMAL(28,2)) AS Revenue, CAST(sum(Revenue) AS DOUBLE) / count(*) AS AOV
FROM orders_c GROUP BY 1, 2 ORDER BY 1, 2
"""

SECOND_ORDER_PATHS_SQL = S.with_ctes(S.ORDERS_CTE) + """,
r AS (
  SELECT o.CustomerID, o.OrderDate, p.Category, row_number() OVER (PARTITION BY o.CustomerID ORDER BY o.OrderDate, o.OrderID) AS n
  FROM orders_c o LEFT JOIN products p ON o.ProductID = p.ProductID
),
b AS (
  SELECT a.CustomerID, a.Category AS FirstCategory, z.Category AS NextCategory, z.CustomerID IS NOT NULL AS again, z.OrderDate - a.OrderDate AS days
  FROM (SELECT * FROM r WHERE n = 1) a LEFT JOIN (SELECT * FROM r WHERE n = 2) z ON a.CustomerID = z.CustomerID
),
s AS (SELECT FirstCategory, count(*) AS starters FROM b GROUP BY FirstCategory)
SELECT b.FirstCategory, b.NextCategory, count(*) AS Customers, """ + S.pct("count(*)", "any_value(s.starters)", 1) + """ AS SharePct,
       """ + S.rdiv("sum(b.days)", "count(*)", 1) + """ AS AvgDaysToNext
FROM b JOIN s ON b.FirstCategory IS NOT DISTINCT FROM s.FirstCategory
WHERE b.again GROUP BY b.FirstCategory, b.NextCategory
"""

REVENUE_RESTATEMENT_SQL = """
WITH o AS (SELECT DISTINCT OrderID, OrderDate, Quantity * UnitPrice AS Revenue, LoadedAt AT TIME ZONE 'UTC' AS Loaded FROM purchases),
m AS (
  SELECT strftime(OrderDate, '%Y-%m') AS OrderMonth,
         CAST((year(Loaded) - year(OrderDate)) * 12 + month(Loaded) - month(OrderDate) AS BIGINT) AS MonthsLate,
         count(*) AS Orders, CAST(sum(Revenue) AS DECIMAL(28,2)) AS Revenue
  FROM o GROUP BY 1, 2
),
t AS (
  SELECT *, CAST(sum(Revenue) OVER (PARTITION BY OrderMonth ORDER BY MonthsLate) AS DECIMAL(28,2)) AS RevenueToDate,
         sum(Revenue) OVER (PARTITION BY OrderMonth) AS whole FROM m
)
SELECT OrderMonth, MonthsLate, Orders, Revenue, RevenueToDate, """ + S.pct(S.units("RevenueToDate", 2), S.units("whole", 2), 1) + """ AS CompletePct FROM t
"""
