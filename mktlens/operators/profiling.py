"""Data-quality and distribution profiles.

All profiles are single distributed passes (or two, for histograms and exact
quantiles) whose results are a handful of rows per column; no column is
gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from mktlens.functions import sqltext as S


def row_count_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table as stored (repeats included) plus a 'TOTAL' row."""
    parts = [df.agg(F.count(F.lit(1)).alias("Rows")).select(F.lit(name).alias("TableName"), "Rows") for name, df in tables.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    total = counts.agg(F.sum("Rows").alias("Rows")).select(F.lit("TOTAL").alias("TableName"), "Rows")
    return counts.unionByName(total)


def control_total(name: str, report: DataFrame, key=()) -> DataFrame:
    """One row: the report's name, its row count, and the sum of all its numbers outside ``key`` (0 if none)."""
    numbers = [f.name for f in report.schema.fields if isinstance(f.dataType, NumericType) and f.name not in key]
    sums = [F.coalesce(F.sum(c).cast("double"), F.lit(0.0)) for c in numbers]
    return report.agg(
        F.count(F.lit(1)).alias("Rows"), reduce(Column.__add__, sums, F.lit(0.0)).alias("ControlTotal")
    ).select(F.lit(name).alias("ReportName"), "Rows", "ControlTotal")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count per (table, column), only where positive; NaN counts as null in float columns.

    One aggregation pass per table computes every column's count at once.
    """
    parts = []
    for name, df in tables.items():
        exprs = []
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`")
            cond = c.isNull() | F.isnan(c) if isinstance(f.dataType, (DoubleType, FloatType)) else c.isNull()
            exprs.append(F.count_if(cond).alias(f.name))
        wide = df.agg(*exprs)
        long = wide.unpivot([], [f.name for f in df.schema.fields], "ColumnName", "NullCount")
        parts.append(long.select(F.lit(name).alias("TableName"), "ColumnName", "NullCount"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("NullCount") > 0)


def _long(df: DataFrame, cols) -> DataFrame:
    """Columns stacked into (Column, v double) rows, nulls dropped."""
    casted = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return casted.unpivot([], list(cols), "Column", "v").where(F.col("v").isNotNull())


def numeric_distributions(df: DataFrame, cols, bins: int = 10, accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample standard deviation, range, approximate quartiles and an equal-width histogram.

    Bins span Min to Max; each is closed on the left and the last also on the
    right; when Min = Max every value falls in the first bin. Quartiles come
    from ``percentile_approx`` (rank error at most Count/accuracy). A column
    without values has a row with a Count of 0.
    """
    long = _long(df, cols)
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    stats = long.groupBy("Column").agg(
        F.count(F.lit(1)).alias("Count"),
        F.avg("v").alias("Mean"),
        F.stddev_samp("v").alias("StdDev"),
        F.min("v").alias("Min"),
        F.max("v").alias("Max"),
        q.alias("q"),
    )
    # the stats table has one row per profiled column, so broadcasting it is bounded
    span = F.col("Max") - F.col("Min")
    raw_bin = F.floor(F.lit(float(bins)) * (F.col("v") - F.col("Min")) / span).cast("int")
    binned = long.join(F.broadcast(stats.select("Column", "Min", "Max")), "Column").select(
        "Column", F.when(span == 0, 0).otherwise(F.least(raw_bin, F.lit(bins - 1))).alias("bin")
    )
    hist = binned.groupBy("Column").agg(
        F.array(*[F.count_if(F.col("bin") == i) for i in range(bins)]).alias("Histogram")
    )
    every = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in cols])).alias("Column"))
    return every.join(stats, "Column", "left").join(hist, "Column", "left").select(
        "Column",
        F.coalesce("Count", F.lit(0)).alias("Count"),
        "Mean",
        F.when(F.col("Count") >= 2, F.col("StdDev")).alias("StdDev"),
        "Min",
        "Max",
        F.col("q")[0].alias("Q1"),
        F.col("q")[1].alias("Median"),
        F.col("q")[2].alias("Q3"),
        F.coalesce("Histogram", F.array(*[F.lit(0).cast("long")] * bins)).alias("Histogram"),
    )


def correlation_matrix(df: DataFrame, cols) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` (diagonal included) in one pass.

    NULL where either variable has zero variance; the diagonal is exactly 1
    where defined and the matrix is symmetric by construction.
    """
    cols = list(cols)
    exprs = [F.var_samp(F.col(c).cast("double")).alias(f"var{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            exprs.append(F.corr(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c{i}_{j}"))
    wide = df.agg(*exprs)
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            ok = (F.col(f"var{i}") > 0) & (F.col(f"var{j}") > 0)
            if i == j:
                value = F.lit(1.0)
            else:
                lo, hi = min(i, j), max(i, j)
                value = F.col(f"c{lo}_{hi}")
            cells.append(F.struct(F.lit(a).alias("VarA"), F.lit(b).alias("VarB"), F.when(ok, value).alias("Correlation")))
    return wide.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*")


def exact_percentiles(df: DataFrame, column: str, probs, buckets: int = 64) -> DataFrame:
    """Exact percentiles with linear interpolation between closest ranks (rank p * (n - 1)).

    Two counts. The first counts values per range, with ``buckets`` ranges for
    each doubling of the value, which shows the range that holds each rank. The
    second counts the single values inside those ranges only. One task orders
    the distinct values of a range: for money, the cents within about one per cent.

    Returns one row with columns ``p0``, ``p1``... in the order of ``probs``,
    NULL if there are no values.
    """
    v = F.col("v")
    band = F.signum(v) * F.floor(F.log2(F.abs(v) + 1) * buckets)
    vals = df.select(F.col(column).cast("double").alias("v")).where(v.isNotNull()).withColumn("band", band)
    ranks = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            ranks.append(F.struct(F.lit(f"{side}{i}").alias("end"), rank.alias("rank"), (pos - F.floor(pos)).alias("part")))
    everything = Window.partitionBy(F.lit(0))
    lower = everything.orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    located = (
        vals.groupBy("band").agg(F.count(F.lit(1)).alias("c"))
        # a few thousand ranges at most from here on
        .select("band", "c", F.coalesce(F.sum("c").over(lower), F.lit(0)).alias("below"), F.sum("c").over(everything).alias("n"))
        .select("band", "below", F.filter(F.array(*ranks), lambda r: (r.rank >= F.col("below")) & (r.rank < F.col("below") + F.col("c"))).alias("wanted"))
        .where(F.size("wanted") > 0)
    )
    up_to = Window.partitionBy("band").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        vals.join(F.broadcast(located), "band")
        .groupBy("band", "v")
        .agg(F.count(F.lit(1)).alias("c"), F.first("below").alias("below"), F.first("wanted").alias("wanted"))
        .withColumn("end", F.col("below") + F.sum("c").over(up_to))
        .select("v", "c", "end", F.explode("wanted").alias("w"))
        .where((F.col("w.rank") < F.col("end")) & (F.col("w.rank") >= F.col("end") - F.col("c")))
    )

    def at(end: str, value):
        return F.max(F.when(F.col("w.end") == end, value))

    return found.agg(*[
        (at(f"lo{i}", v) + (at(f"hi{i}", v) - at(f"lo{i}", v)) * at(f"lo{i}", F.col("w.part"))).alias(f"p{i}") for i in range(len(probs))
    ])


def revenue_outliers(orders: DataFrame, k: float = 1.5) -> DataFrame:
    """Orders whose Revenue lies strictly outside [Q1 - k*IQR, Q3 + k*IQR] of all order revenue."""
    q = exact_percentiles(orders, "Revenue", [0.25, 0.75])
    iqr = F.col("p1") - F.col("p0")
    fences = q.select((F.col("p0") - F.lit(k) * iqr).alias("LowerFence"), (F.col("p1") + F.lit(k) * iqr).alias("UpperFence"))
    rev = F.col("Revenue").cast("double")
    return (
        orders.crossJoin(F.broadcast(fences))
        .where((rev < F.col("LowerFence")) | (rev > F.col("UpperFence")))
        .select("OrderID", "CustomerID", rev.alias("Revenue"), "LowerFence", "UpperFence")
    )


# ---------------------------------------------------------------------------
# The same reports in plain SQL over the raw tables.

_RAW = ("products", "campaigns", "posts", "engagement", "campaign_daily", "customers", "purchases", "influencers", "audience", "accounts")

ROW_COUNT_AUDIT_SQL = (
    "WITH c AS (\n"
    + "\nUNION ALL\n".join(f"  SELECT '{t}' AS TableName, count(*) AS Rows FROM {t}" for t in _RAW)
    + "\n)\nSELECT TableName, Rows FROM c UNION ALL SELECT 'TOTAL', CAST(sum(Rows) AS BIGINT) FROM c\n"
)

REVENUE_OUTLIERS_SQL = S.with_ctes(S.ORDERS_CTE) + """,
q AS (SELECT quantile_cont(CAST(Revenue AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(Revenue AS DOUBLE), 0.75) AS q3 FROM orders_c),
f AS (SELECT q1 - 1.5 * (q3 - q1) AS LowerFence, q3 + 1.5 * (q3 - q1) AS UpperFence FROM q)
SELECT OrderID, CustomerID, CAST(Revenue AS DOUBLE) AS Revenue, LowerFence, UpperFence
FROM orders_c, f WHERE CAST(Revenue AS DOUBLE) < LowerFence OR CAST(Revenue AS DOUBLE) > UpperFence
"""


def _null_sql() -> str:
    from mktlens.schemas import RAW_SCHEMAS

    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            parts.append(f"SELECT '{table}' AS TableName, '{f.name}' AS ColumnName, count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS NullCount FROM {table}")
    return "SELECT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n) WHERE NullCount > 0\n"


NULL_PROFILE_SQL = _null_sql()
