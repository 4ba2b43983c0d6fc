"""Churn modelling: features, labels, encoding, split, weights, forest, scoring and evaluation.

A buyer is churned when the last order is more than ``days`` before the
reporting date. Features come from the buyer's order history and profile.
Every step is a DataFrame transform or an MLlib estimator; the split and the
evaluation metrics are computed with aggregations rather than collected rows.

Note that DaysSinceLastOrder is both a feature and the quantity the label is
defined on, so a forest separates the classes almost perfectly; that mirrors
how the model is specified and is kept on purpose.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mktlens.functions import sqltext as S
from mktlens.functions.measures import pct_of, round_div, round_half_up, units
from mktlens.operators.customers import customer_rollup
from mktlens.operators.derive import DEFAULT_AS_OF, as_date

FEATURES = (
    "DaysSinceLastOrder",
    "TotalOrders",
    "TotalRevenue",
    "AvgOrderValue",
    "CustomerAge",
    "Age",
    "AcqChannel_enc",
    "Segment_enc",
    "TotalReturns",
)
ENCODED = ("AcqChannel", "Segment", "Gender")

# Risk bands: (label, upper bound inclusive); above the last bound is High Risk.
RISK_BANDS = ("Low Risk", "Medium Risk", "High Risk")
RISK_CUTS = (0.3, 0.6)


def customer_features(orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per-buyer order history: counts, exact revenue, mean order value, dates, returns, recency, tenure."""
    r = customer_rollup(orders)
    day = as_date(as_of)
    return r.select(
        "CustomerID",
        F.col("Orders").alias("TotalOrders"),
        F.col("RevenueSum").cast("decimal(28,2)").alias("TotalRevenue"),
        (F.col("RevenueSum").cast("double") / F.col("Orders")).alias("AvgOrderValue"),
        "LastOrderDate",
        "FirstOrderDate",
        F.col("Returns").alias("TotalReturns"),
        F.datediff(day, "LastOrderDate").cast("long").alias("DaysSinceLastOrder"),
        F.datediff(day, "FirstOrderDate").cast("long").alias("CustomerAge"),
    )


def churn_labels(customers: DataFrame, features: DataFrame, days: int = 90) -> DataFrame:
    """Buyers present in ``customers`` with IsChurned = 1 when DaysSinceLastOrder > ``days``."""
    known = customers.select("CustomerID")
    return features.join(known, "CustomerID", "inner").select(
        "CustomerID", "DaysSinceLastOrder", (F.col("DaysSinceLastOrder") > days).cast("long").alias("IsChurned")
    )


def class_balance(labels: DataFrame) -> DataFrame:
    """Modelled customers with churned and active counts and shares."""
    return labels.agg(
        F.count(F.lit(1)).alias("Modelled"),
        F.count_if(F.col("IsChurned") == 1).alias("Churned"),
        F.count_if(F.col("IsChurned") == 0).alias("Active"),
    ).select(
        "Modelled",
        "Churned",
        "Active",
        pct_of("Churned", "Modelled", 1).alias("ChurnedPct"),
        pct_of("Active", "Modelled", 1).alias("ActivePct"),
    )


def modelled_buyers(customers: DataFrame, features: DataFrame) -> DataFrame:
    """Buyers present in ``customers``, with their order history and the profile columns the model uses."""
    return features.join(customers.select("CustomerID", "Age", *ENCODED), "CustomerID", "inner")


def category_lists(buyers: DataFrame, cols=ENCODED) -> DataFrame:
    """One row with the distinct non-null values of each column, in code-point order.

    One aggregation collects the lists of all columns. They are columns of a few
    fixed values, so the row stays small.
    """
    return buyers.agg(*[F.array_sort(F.collect_set(c)).alias(f"{c}_values") for c in cols])


def category_codes(buyers: DataFrame, lists: DataFrame, cols=ENCODED) -> DataFrame:
    """``buyers`` with ``<column>_enc``, each value's zero-based place in its list (NULL if it is not there)."""
    place = {f"{c}_enc": F.nullif(F.array_position(f"{c}_values", F.col(c)), F.lit(0)) - 1 for c in cols}
    return buyers.crossJoin(F.broadcast(lists)).select(*buyers.columns, *[p.cast("long").alias(c) for c, p in place.items()])


def encode_categories(customers: DataFrame, labels: DataFrame, cols=ENCODED) -> DataFrame:
    """Zero-based codes of each column's distinct non-null values among modelled customers, in code-point order."""
    modelled = customers.join(labels.select("CustomerID"), "CustomerID", "inner").select("CustomerID", *cols)
    return category_codes(modelled, category_lists(modelled, cols), cols).drop(*cols)


def model_frame(coded: DataFrame, *more) -> DataFrame:
    """Buyers with category codes as CustomerID, IsChurned, the feature columns (NULL as 0) and columns ``more``."""
    return coded.select(
        "CustomerID", "IsChurned", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FEATURES], *more
    )


def history_at(orders: DataFrame, days) -> DataFrame:
    """:func:`customer_features` as of each of several ``days``, from the orders up to that day.

    Each row also has AsOf and NextOrderDate, the buyer's first order after that
    day. Orders are first summed per buyer and period between the days, so a
    buyer with very many orders becomes a few rows before the periods are
    combined.
    """
    days = sorted(days)
    ends = F.array(*[as_date(d) for d in days])
    periods = orders.groupBy("CustomerID", F.size(F.filter(ends, lambda d: d < F.col("OrderDate"))).alias("period")).agg(
        F.count(F.lit(1)).alias("Orders"),
        F.sum("Revenue").alias("Revenue"),
        F.count_if("IsReturn").alias("Returns"),
        F.min("OrderDate").alias("First"),
        F.max("OrderDate").alias("Last"),
    )
    seen = F.col("period") <= F.col("pos")
    history = (
        periods.select("*", F.posexplode(ends).alias("pos", "AsOf"))
        .groupBy("AsOf", "CustomerID")
        .agg(
            F.sum(F.when(seen, F.col("Orders"))).alias("TotalOrders"),
            F.sum(F.when(seen, F.col("Revenue"))).cast("decimal(28,2)").alias("TotalRevenue"),
            F.sum(F.when(seen, F.col("Returns"))).alias("TotalReturns"),
            F.min(F.when(seen, F.col("First"))).alias("FirstOrderDate"),
            F.max(F.when(seen, F.col("Last"))).alias("LastOrderDate"),
            F.min(F.when(~seen, F.col("First"))).alias("NextOrderDate"),
        )
        .where("TotalOrders > 0")
    )
    return history.select(
        "*",
        (F.col("TotalRevenue").cast("double") / F.col("TotalOrders")).alias("AvgOrderValue"),
        F.datediff("AsOf", "LastOrderDate").cast("long").alias("DaysSinceLastOrder"),
        F.datediff("AsOf", "FirstOrderDate").cast("long").alias("CustomerAge"),
    )


def feature_matrix(frame: DataFrame) -> DataFrame:
    """Features as an array of nine doubles in the model's order, with the label."""
    return frame.select("CustomerID", F.array(*[F.col(c) for c in FEATURES]).alias("Features"), "IsChurned")


def stratified_split(labels: DataFrame, test: float = 0.2, seed: int = 42, key: str = "CustomerID", label: str = "IsChurned", buckets: int = 1024) -> DataFrame:
    """Exact seeded split: per class with c rows, floor(test * c + 0.5) rows go to test.

    Rows are ordered within their class by a seeded 64-bit hash of the key, and
    the first rows form the test part. To find them without one task per
    class, the hash range is cut into ``buckets`` slices by its top bits: per
    (class, slice) counts locate the slice holding each class's cut-off, and
    only that slice is ranked row by row. The result depends only on the seed
    and the keys, never on row order or partitioning.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    bits = max(1, (buckets - 1).bit_length())
    rows = labels.select("*", h.alias("_h"), F.shiftright(h, 64 - bits).alias("_b"))
    per_slice = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(label).orderBy("_b")
    slices = per_slice.select(
        label,
        "_b",
        "_n",
        F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(label)).alias("_class_n"),
    ).withColumn("_k", F.floor(F.col("_class_n") * F.lit(test) + F.lit(0.5)).cast("long"))
    # the slice table has at most 2 * buckets rows, so broadcasting it is bounded
    j = rows.join(F.broadcast(slices), [label, "_b"], "inner")
    within = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key))
    ranked = j.withColumn(
        "_in_test",
        F.when(F.col("_before") + F.col("_n") <= F.col("_k"), F.lit(True))
        .when(F.col("_before") >= F.col("_k"), F.lit(False))
        .otherwise(F.lit(None)),
    )
    settled = ranked.where(F.col("_in_test").isNotNull())
    edge = ranked.where(F.col("_in_test").isNull()).withColumn(
        "_in_test", F.col("_before") + within <= F.col("_k")
    )
    cols = [c for c in labels.columns]
    return settled.select(*cols, F.col("_in_test").alias("IsTest")).unionByName(
        edge.select(*cols, F.col("_in_test").alias("IsTest"))
    )


def balanced_weights(split: DataFrame, label: str = "IsChurned") -> DataFrame:
    """Per class present in the training part: TrainRows and Weight = all / (classes * TrainRows)."""
    train = split.where(~F.col("IsTest"))
    per = train.groupBy(label).agg(F.count(F.lit(1)).alias("TrainRows"))
    tot = per.agg(F.sum("TrainRows").alias("_all"), F.count(F.lit(1)).alias("_classes"))
    return per.crossJoin(F.broadcast(tot)).select(
        label, "TrainRows", (F.col("_all") / (F.col("_classes") * F.col("TrainRows"))).alias("Weight")
    )


def train_churn_model(train: DataFrame, trees: int = 50, depth: int = 4, seed: int = 42) -> PipelineModel:
    """Fit a class-weighted random forest on rows with FEATURES, IsChurned and Weight."""
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol="Weight",
        numTrees=trees,
        maxDepth=depth,
        seed=seed,
        featureSubsetStrategy="sqrt",
    )
    prepared = _vectorised(train)
    return Pipeline(stages=[rf]).fit(prepared)


def _vectorised(frame: DataFrame) -> DataFrame:
    # naming both classes keeps two probabilities even where training rows have one class
    classes = {"ml_attr": {"type": "nominal", "name": "label", "vals": ["0.0", "1.0"]}}
    return frame.withColumn("features", array_to_vector(F.array(*[F.col(c) for c in FEATURES]))).withColumn(
        "label", F.col("IsChurned").cast("double").alias("label", metadata=classes)
    )


def score_churn(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Adds RawProbability (unrounded P(churn)), ChurnProbability (4 places) and ChurnPrediction."""
    p = vector_to_array(F.col("probability"))[1]
    scored = model.transform(_vectorised(frame)).withColumn("RawProbability", p)
    return scored.drop("features", "label", "rawPrediction", "probability", "prediction").select(
        "*",
        F.round(F.col("RawProbability"), 4).alias("ChurnProbability"),
        (F.col("RawProbability") > 0.5).cast("long").alias("ChurnPrediction"),
    )


def risk_band(prob, cuts=RISK_CUTS):
    """'Low Risk' up to cuts[0] (0 included), 'Medium Risk' up to cuts[1], else 'High Risk'."""
    p = prob if not isinstance(prob, str) else F.col(prob)
    return F.when(p.isNull(), None).when(p <= cuts[0], RISK_BANDS[0]).when(p <= cuts[1], RISK_BANDS[1]).otherwise(RISK_BANDS[2])


def risk_bands(scored: DataFrame, cuts=RISK_CUTS) -> DataFrame:
    """CustomerID, ChurnProbability and its risk band for every scored buyer."""
    return scored.select("CustomerID", "ChurnProbability", risk_band("ChurnProbability", cuts).alias("ChurnRisk"))


def _bands_table(spark) -> DataFrame:
    return spark.createDataFrame([(b, i) for i, b in enumerate(RISK_BANDS)], "ChurnRisk string, _order int")


def risk_distribution(banded: DataFrame) -> DataFrame:
    """Buyers per risk band, all three bands listed, most populated first."""
    counts = banded.groupBy("ChurnRisk").agg(F.count(F.lit(1)).alias("Customers"))
    return (
        _bands_table(banded.sparkSession)
        .join(counts, "ChurnRisk", "left")
        .select("ChurnRisk", F.coalesce("Customers", F.lit(0)).alias("Customers"), "_order")
        .orderBy(F.desc("Customers"), "_order")
        .drop("_order")
    )


def top_churn_risks(banded: DataFrame, features: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` buyers most likely to churn (ties to the smaller CustomerID) with orders and revenue."""
    return (
        banded.join(features.select("CustomerID", "TotalOrders", "TotalRevenue"), "CustomerID", "inner")
        .orderBy(F.desc("ChurnProbability"), "CustomerID")
        .limit(n)
        .select("CustomerID", "ChurnProbability", "ChurnRisk", "TotalOrders", round_half_up("TotalRevenue", 2).alias("TotalRevenue"))
    )


def revenue_at_risk(banded: DataFrame, features: DataFrame, retained: float = 0.3) -> DataFrame:
    """Per band: buyers, revenue, mean recency and the revenue a retention effort would protect."""
    j = banded.join(features.select("CustomerID", "TotalRevenue", "DaysSinceLastOrder"), "CustomerID", "inner")
    agg = j.groupBy("ChurnRisk").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("TotalRevenue").alias("rev"),
        F.sum("DaysSinceLastOrder").alias("days"),
    )
    keep = int(round(retained * 10**6))
    return (
        _bands_table(banded.sparkSession)
        .join(agg, "ChurnRisk", "left")
        .select(
            "ChurnRisk",
            F.coalesce("n", F.lit(0)).alias("Customers"),
            round_half_up("rev", 2).alias("TotalRevenue"),
            round_div(F.col("days"), F.col("n"), 1).alias("AvgDaysSinceLastOrder"),
            round_div(units("rev", 2) * keep, F.lit(100 * 10**6), 2).alias("ProtectedRevenue"),
            "_order",
        )
        .orderBy("_order")
        .drop("_order")
    )


def churn_by_channel(labels: DataFrame, customers: DataFrame) -> DataFrame:
    """Churned share of modelled customers by acquisition channel."""
    agg = (
        labels.join(customers.select("CustomerID", "AcqChannel"), "CustomerID", "inner")
        .groupBy("AcqChannel")
        .agg(F.count(F.lit(1)).alias("Customers"), F.count_if(F.col("IsChurned") == 1).alias("Churned"))
    )
    return agg.select("AcqChannel", "Customers", "Churned", pct_of("Churned", "Customers", 1).alias("ChurnRatePct")).orderBy(
        F.desc("ChurnRatePct"), "AcqChannel"
    )


def win_back_list(banded: DataFrame, customers: DataFrame, features: DataFrame) -> DataFrame:
    """Every high-risk buyer in customers with segment, channel, probability and revenue."""
    return (
        banded.where(F.col("ChurnRisk") == RISK_BANDS[2])
        .join(customers.select("CustomerID", "Segment", "AcqChannel"), "CustomerID", "inner")
        .join(features.select("CustomerID", "TotalRevenue"), "CustomerID", "inner")
        .select("CustomerID", "Segment", "AcqChannel", "ChurnProbability", round_half_up("TotalRevenue", 2).alias("TotalRevenue"))
        .orderBy(F.desc("ChurnProbability"), "CustomerID")
    )


def confusion_counts(pred: DataFrame, label: str = "IsChurned", prediction: str = "ChurnPrediction") -> DataFrame:
    """One row with tn, fp, fn, tp."""
    a, p = F.col(label), F.col(prediction)
    return pred.agg(
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
    )


def confusion_matrix(pred: DataFrame, label: str = "IsChurned", prediction: str = "ChurnPrediction") -> DataFrame:
    """Always four rows (Actual, Predicted, Count), zero for an empty cell."""
    c = confusion_counts(pred, label, prediction)
    cells = [F.struct(F.lit(a).cast("long").alias("Actual"), F.lit(p).cast("long").alias("Predicted"), F.col(n).alias("Count"))
             for a, p, n in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))]
    return c.select(F.explode(F.array(*cells)).alias("x")).select("x.*")


def _sdiv(a, b):
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def classification_report(pred: DataFrame, label: str = "IsChurned", prediction: str = "ChurnPrediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, and macro and weighted means (zero divisor gives 0)."""
    c = confusion_counts(pred, label, prediction)
    tn, fp, fn, tp = (F.col(x).cast("double") for x in ("tn", "fp", "fn", "tp"))
    n = tn + fp + fn + tp
    s0, s1 = tn + fp, fn + tp
    p0, r0 = _sdiv(tn, tn + fn), _sdiv(tn, tn + fp)
    p1, r1 = _sdiv(tp, tp + fp), _sdiv(tp, tp + fn)
    m = c.select(
        p0.alias("p0"), r0.alias("r0"), p1.alias("p1"), r1.alias("r1"), s0.alias("s0"), s1.alias("s1"), n.alias("n"),
        _sdiv(tn + tp, n).alias("acc"),
    )
    f0 = _sdiv(2 * F.col("p0") * F.col("r0"), F.col("p0") + F.col("r0"))
    f1 = _sdiv(2 * F.col("p1") * F.col("r1"), F.col("p1") + F.col("r1"))
    m = m.withColumn("f0", f0).withColumn("f1", f1)

    def wavg(a, b):
        return _sdiv(F.col(a) * F.col("s0") + F.col(b) * F.col("s1"), F.col("n"))

    rows = [
        ("Active", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        ("Churned", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        ("accuracy", F.lit(None).cast("double"), F.lit(None).cast("double"), F.col("acc"), F.col("n")),
        ("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2, (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        ("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("n")),
    ]
    structs = [
        F.struct(F.lit(k).alias("Class"), p.alias("Precision"), r.alias("Recall"), f.alias("F1"), s.cast("long").alias("Support"))
        for k, p, r, f, s in rows
    ]
    return m.select(F.explode(F.array(*structs)).alias("x")).select("x.*")


def roc_auc(scored: DataFrame, label: str = "IsChurned", score: str = "ChurnProbability", buckets: int = 1024, places: int | None = 3) -> DataFrame:
    """Exact area under the ROC curve: P(churned score > active score) with ties counted as 1/2.

    Scores are counted per distinct value; the count of active rows below each
    value comes from a running sum computed per score slice (scores are
    probabilities in [0, 1]) plus the totals of the lower slices, so no single
    task sees every distinct score. Rounded to ``places`` (None: not at all); NULL if a class is empty.
    """
    s = F.col(score).cast("double")
    per = scored.groupBy(s.alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    ).withColumn("b", F.least(F.greatest(F.floor(F.col("s") * buckets), F.lit(0)), F.lit(buckets)).cast("long"))
    per_b = per.groupBy("b").agg(F.sum("neg").alias("bneg"))
    offs = per_b.select(
        "b", F.coalesce(F.sum("bneg").over(Window.orderBy("b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("off")
    )
    w = Window.partitionBy("b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    # at most buckets + 1 slice offsets: a bounded broadcast
    ranked = per.join(F.broadcast(offs), "b").withColumn("below", F.col("off") + F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = ranked.agg(
        F.sum(F.col("pos") * (2 * F.col("below") + F.col("neg"))).alias("twice"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    pairs = F.col("P").cast("decimal(38,0)") * F.col("N") * 2
    area = F.try_divide(F.col("twice").cast("double"), pairs.cast("double")) if places is None else round_div(F.col("twice"), pairs, places)
    return agg.select(F.when((F.col("P") > 0) & (F.col("N") > 0), area).alias("AUC"))


def feature_importance(model: PipelineModel, names=FEATURES):
    """(name, importance) pairs of the fitted forest, ascending by importance.

    The importances are a property of the fitted model (one number per
    feature), so they are read from the model rather than computed over data.
    """
    imp = model.stages[-1].featureImportances.toArray()
    return sorted(zip(names, (float(x) for x in imp)), key=lambda t: t[1])


def feature_importance_frame(spark, model: PipelineModel, names=FEATURES) -> DataFrame:
    """The forest's impurity importances as a DataFrame (Feature, Importance), ascending."""
    return spark.createDataFrame(feature_importance(model, names), "Feature string, Importance double")


def holdout_labels(customers: DataFrame, orders: DataFrame, as_of=DEFAULT_AS_OF, days: int = 90) -> tuple[DataFrame, DataFrame]:
    """Leak-free alternative to :func:`churn_labels`: features and labels from separate periods.

    Features use only orders up to ``as_of - days``; a buyer of that period is
    churned when they place no order in the following ``days`` days. Returns
    (features as of the cut-off, labels). Recency then no longer defines the
    label, so the model has to learn churn rather than read it off a feature.
    """
    cut = F.date_sub(as_date(as_of), days)
    before = orders.where(F.col("OrderDate") <= cut)
    after = orders.where((F.col("OrderDate") > cut) & (F.col("OrderDate") <= as_date(as_of)))
    feats = customer_features(before, cut)
    returned = after.select("CustomerID").distinct().withColumn("_back", F.lit(True))
    labels = (
        feats.join(customers.select("CustomerID"), "CustomerID", "inner")
        .join(returned, "CustomerID", "left")
        .select("CustomerID", "DaysSinceLastOrder", F.when(F.col("_back"), 0).otherwise(1).cast("long").alias("IsChurned"))
    )
    return feats, labels


# ---------------------------------------------------------------------------
# The same steps in plain SQL over the raw tables.

_FEATURES_SQL = S.with_ctes(S.ORDERS_CTE) + """,
feat AS (
  SELECT CustomerID, count(*) AS TotalOrders, CAST(sum(Revenue) AS DECIMAL(28,2)) AS TotalRevenue,
         CAST(sum(Revenue) AS DOUBLE) / count(*) AS AvgOrderValue, max(OrderDate) AS LastOrderDate,
         min(OrderDate) AS FirstOrderDate, count(*) FILTER (WHERE IsReturn) AS TotalReturns,
         CAST(DATE '2026-06-30' - max(OrderDate) AS BIGINT) AS DaysSinceLastOrder,
         CAST(DATE '2026-06-30' - min(OrderDate) AS BIGINT) AS CustomerAge
  FROM orders_c GROUP BY CustomerID
),
labels AS (
  SELECT f.CustomerID, f.DaysSinceLastOrder, CAST(f.DaysSinceLastOrder > 90 AS BIGINT) AS IsChurned
  FROM feat f JOIN customers c ON f.CustomerID = c.CustomerID
)"""

CUSTOMER_FEATURES_SQL = _FEATURES_SQL + "\nSELECT * FROM feat\n"

CHURN_LABELS_SQL = _FEATURES_SQL + "\nSELECT * FROM labels\n"

CLASS_BALANCE_SQL = _FEATURES_SQL + f"""
SELECT count(*) AS Modelled, count(*) FILTER (WHERE IsChurned = 1) AS Churned, count(*) FILTER (WHERE IsChurned = 0) AS Active,
       {S.pct('count(*) FILTER (WHERE IsChurned = 1)', 'count(*)', 1)} AS ChurnedPct,
       {S.pct('count(*) FILTER (WHERE IsChurned = 0)', 'count(*)', 1)} AS ActivePct
FROM labels
"""


def _code(col: str) -> str:
    return f"""c_{col} AS (
  SELECT {col}, CAST(row_number() OVER (ORDER BY {col}) - 1 AS BIGINT) AS code
  FROM (SELECT DISTINCT c.{col} FROM labels l JOIN customers c ON l.CustomerID = c.CustomerID WHERE c.{col} IS NOT NULL)
)"""


ENCODE_CATEGORIES_SQL = _FEATURES_SQL + ",\n" + ",\n".join(_code(c) for c in ENCODED) + """
SELECT l.CustomerID, a.code AS AcqChannel_enc, s.code AS Segment_enc, g.code AS Gender_enc
FROM labels l JOIN customers c ON l.CustomerID = c.CustomerID
LEFT JOIN c_AcqChannel a ON c.AcqChannel = a.AcqChannel
LEFT JOIN c_Segment s ON c.Segment = s.Segment
LEFT JOIN c_Gender g ON c.Gender = g.Gender
"""

CHURN_BY_CHANNEL_SQL = _FEATURES_SQL + f"""
SELECT c.AcqChannel, count(*) AS Customers, count(*) FILTER (WHERE l.IsChurned = 1) AS Churned,
       {S.pct('count(*) FILTER (WHERE l.IsChurned = 1)', 'count(*)', 1)} AS ChurnRatePct
FROM labels l JOIN customers c ON l.CustomerID = c.CustomerID
GROUP BY c.AcqChannel ORDER BY ChurnRatePct DESC
"""

# The split fixes each class's test size, so the training counts and weights
# follow from the class sizes alone.
BALANCED_WEIGHTS_SQL = _FEATURES_SQL + """,
per AS (SELECT IsChurned, count(*) - CAST(floor(0.2 * count(*) + 0.5) AS BIGINT) AS TrainRows FROM labels GROUP BY IsChurned),
present AS (SELECT * FROM per WHERE TrainRows > 0)
SELECT IsChurned, TrainRows,
       CAST((SELECT sum(TrainRows) FROM present) AS DOUBLE) / ((SELECT count(*) FROM present) * TrainRows) AS Weight
FROM present
"""

HOLDOUT_LABELS_SQL = S.with_ctes(S.ORDERS_CTE) + """,
feat AS (
  SELECT CustomerID, CAST(DATE '2026-06-30' - INTERVAL 90 DAY AS DATE) - max(OrderDate) AS d
  FROM orders_c WHERE OrderDate <= DATE '2026-06-30' - INTERVAL 90 DAY GROUP BY CustomerID
),
back AS (
  SELECT DISTINCT CustomerID FROM orders_c
  WHERE OrderDate > DATE '2026-06-30' - INTERVAL 90 DAY AND OrderDate <= DATE '2026-06-30'
)
SELECT f.CustomerID, CAST(f.d AS BIGINT) AS DaysSinceLastOrder, CAST(b.CustomerID IS NULL AS BIGINT) AS IsChurned
FROM feat f JOIN customers c ON f.CustomerID = c.CustomerID LEFT JOIN back b ON f.CustomerID = b.CustomerID
"""
