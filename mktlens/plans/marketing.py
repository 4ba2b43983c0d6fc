"""End-to-end jobs: each function takes ``(spark, root)``, reads the raw tables under
``root`` and returns the report as a DataFrame. In place of a folder, reports also
take an open :class:`MarketingData`, such as tables loaded before.

:class:`MarketingData` holds the raw tables and the cleaned analysis tables as
lazily built DataFrames (plans, not cached data), so a job only reads the
tables and columns its report needs; Spark prunes the rest at the scan.
Jobs that publish tables write them under :func:`mktlens.session.output_root`.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mktlens.operators import buying as B
from mktlens.operators import campaigns as C
from mktlens.operators import churn as M
from mktlens.operators import content as T
from mktlens.operators import customers as U
from mktlens.operators import derive as D
from mktlens.operators import insights as I
from mktlens.operators import markets as K
from mktlens.operators import profiling as P
from mktlens.operators import references as R
from mktlens.operators import response as E
from mktlens.schemas import RAW_TABLES
from mktlens.session import ensure_checkpoint_dir, fresh_subdir, output_root
from mktlens.sources.exports import load_exports
from mktlens.sources.models import load_model, save_model
from mktlens.sources.tables import load_tables, publish_table, read_raw, write_tables

AS_OF = D.DEFAULT_AS_OF


class MarketingData:
    """Raw and analysis tables of one data folder, built on first use."""

    def __init__(self, spark: SparkSession, root: str, as_of=AS_OF, fmt: str = "parquet"):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.fmt = fmt

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.root, name, self.fmt)

    def raw_tables(self) -> dict[str, DataFrame]:
        return load_tables(self.spark, self.root, RAW_TABLES, self.fmt)

    # analysis tables -------------------------------------------------------
    @cached_property
    def products(self) -> DataFrame:
        return D.build_products(self.raw("products"))

    @cached_property
    def campaigns(self) -> DataFrame:
        return D.build_campaigns(self.raw("campaigns"), self.as_of)

    @cached_property
    def posts(self) -> DataFrame:
        return D.build_posts(self.raw("posts"))

    @cached_property
    def engagement(self) -> DataFrame:
        return D.build_engagement(self.raw("posts"), self.raw("engagement"))

    @cached_property
    def campaign_performance(self) -> DataFrame:
        return D.build_campaign_daily(self.raw("campaign_daily"), self.raw("campaigns"))

    @cached_property
    def orders(self) -> DataFrame:
        return D.build_orders(self.raw("purchases"), self.raw("products"))

    @cached_property
    def audience(self) -> DataFrame:
        return D.build_audience(self.raw("audience"), self.raw("accounts"))

    @cached_property
    def influencers(self) -> DataFrame:
        return D.build_influencers(self.raw("influencers"))

    @cached_property
    def customers(self) -> DataFrame:
        return self.raw("customers")

    @cached_property
    def calendar(self) -> DataFrame:
        facts = [(self.raw("posts"), "PostDate"), (self.raw("purchases"), "OrderDate"), (self.raw("campaign_daily"), "Date")]
        return D.calendar_for(facts, self.as_of)

    # derived inputs ----------------------------------------------------------
    @cached_property
    def content(self) -> DataFrame:
        """Engagement rows with the post attributes content reports use, from one posts join."""
        posts = self.raw("posts").withColumn("IsSponsored", F.col("CampaignID").isNotNull())
        return D.build_engagement(posts, self.raw("engagement"), extra=T.POST_ATTRS)

    @cached_property
    def delivery(self) -> DataFrame:
        """Delivery rows with per-day ratios, without the platform join of the published table."""
        return D.delivery_metrics(self.raw("campaign_daily"))

    @cached_property
    def campaign_rows(self) -> DataFrame:
        return C.campaign_rows(self.delivery, self.campaigns)

    @cached_property
    def features(self) -> DataFrame:
        return M.customer_features(self.orders, self.as_of)

    @cached_property
    def labels(self) -> DataFrame:
        return M.churn_labels(self.customers, self.features)

    @cached_property
    def buyers(self) -> DataFrame:
        """Modelled customers with history, profile and label, computed once.

        They are checkpointed, since training and scoring read them many times.
        """
        ensure_checkpoint_dir(self.spark)
        churned = (F.col("DaysSinceLastOrder") > 90).cast("long").alias("IsChurned")
        return M.modelled_buyers(self.customers, self.features).select("*", churned).checkpoint()

    @cached_property
    def coded_buyers(self) -> DataFrame:
        return M.category_codes(self.buyers, M.category_lists(self.buyers))

    @cached_property
    def model_frame(self) -> DataFrame:
        return M.model_frame(self.coded_buyers)

    def analysis_tables(self) -> dict[str, DataFrame]:
        """The ten analysis tables by their published names."""
        return {
            "products": self.products,
            "campaigns": self.campaigns,
            "posts": self.posts,
            "engagement": self.engagement,
            "campaign_performance": self.campaign_performance,
            "orders": self.orders,
            "audience": self.audience,
            "influencers": self.influencers,
            "calendar": self.calendar,
            "customers": self.customers,
        }


# Loaded tables that stand in for a raw table of another name.
LOADED_AS = {"purchases": "orders", "campaign_daily": "campaign_performance"}


class LoadedData(MarketingData):
    """Analysis tables that were written before, so that reports skip the cleaning.

    ``tables`` holds the ten analysis tables by their published names.
    """

    def __init__(self, spark: SparkSession, tables: dict[str, DataFrame], as_of=AS_OF):
        super().__init__(spark, "", as_of)
        vars(self).update(tables)  # takes the place of the tables built on first use

    def raw(self, name: str) -> DataFrame:
        """The loaded table with the rows of raw table ``name``; it has most of its columns."""
        return getattr(self, LOADED_AS.get(name, name))

    @cached_property
    def content(self) -> DataFrame:
        return T.content_rows(self.posts, self.engagement)

    @cached_property
    def delivery(self) -> DataFrame:
        return self.campaign_performance.drop("Platform")


def _open(spark: SparkSession, root) -> MarketingData:
    """The data under folder ``root``; reports also take data that is open already."""
    return root if isinstance(root, MarketingData) else MarketingData(spark, root)


def _publish(spark: SparkSession, name: str, df: DataFrame, out: str | None = None) -> DataFrame:
    """Publish ``df`` as table ``name`` under the output folder and return it read back."""
    return publish_table(df, out or output_root(spark), name)


# ---------------------------------------------------------------------------
# Loads

def load_marketing_tables(spark: SparkSession, root: str, out: str | None = None, parallel: int = 4) -> DataFrame:
    """Nightly load: write the ten analysis tables, up to ``parallel`` at once, and report their row counts."""
    written = write_tables(MarketingData(spark, root).analysis_tables(), out or output_root(spark), parallel)
    return P.row_count_audit(written).where(F.col("TableName") != "TOTAL")


def build_products_table(spark, root):
    """Publish the products table with each product's unit cost."""
    return _publish(spark, "products", MarketingData(spark, root).products)


def build_campaigns_table(spark, root):
    """Publish the campaigns table with end date, status and display name."""
    return _publish(spark, "campaigns", MarketingData(spark, root).campaigns)


def build_posts_table(spark, root):
    """Publish the posts table, each post once, with sponsorship and video flags."""
    return _publish(spark, "posts", MarketingData(spark, root).posts)


def build_engagement_table(spark, root):
    """Publish each post's current engagement (latest snapshot) with its rates."""
    return _publish(spark, "engagement", MarketingData(spark, root).engagement)


def build_campaign_daily_table(spark, root):
    """Publish daily campaign delivery with per-day return on spend and cost ratios."""
    return _publish(spark, "campaign_performance", MarketingData(spark, root).campaign_performance)


def build_orders_table(spark, root):
    """Publish the orders table, each order once, with revenue and margin."""
    return _publish(spark, "orders", MarketingData(spark, root).orders)


def build_audience_table(spark, root):
    """Publish the follower ledger: running follower totals per platform."""
    return _publish(spark, "audience", MarketingData(spark, root).audience)


def build_influencers_table(spark, root):
    """Publish influencer partnerships with tier, return on fee and cost per engagement."""
    return _publish(spark, "influencers", MarketingData(spark, root).influencers)


def build_calendar_table(spark, root):
    """Publish the calendar from the earliest fact date to the reporting date."""
    return _publish(spark, "calendar", MarketingData(spark, root).calendar)


def load_exported_tables(spark: SparkSession, exports: dict[str, DataFrame], schemas, out: str | None = None, prefix: str = ""):
    """Load analysis tables exported with text dates; posts and orders also get Year and Month.

    See :func:`mktlens.sources.exports.load_exports` for the tables it makes and the report it returns.
    """
    return load_exports(exports, schemas, out or output_root(spark), {"posts": "PostDate", "orders": "OrderDate"}, prefix)


# ---------------------------------------------------------------------------
# Content

def content_summary(spark, root):
    """One-row summary of posted content and its engagement."""
    return T.content_summary(_open(spark, root).content)


def platform_performance(spark, root):
    """Content performance by platform, busiest reach first."""
    return T.platform_performance(_open(spark, root).content)


def content_type_performance(spark, root):
    """Content performance by content type, most engaging first."""
    return T.content_type_performance(_open(spark, root).content)


def top_posts(spark, root):
    """The twenty posts with the highest engagement rate."""
    return T.top_posts(_open(spark, root).content)


def bottom_posts(spark, root):
    """The twenty least engaging posts among those reaching more than 1,000 people."""
    return T.bottom_posts(_open(spark, root).content)


def monthly_content_trend(spark, root):
    """Posts, reach, engagement rate and clicks per month and platform."""
    return T.monthly_content_trend(_open(spark, root).content)


def posting_hour_performance(spark, root):
    """Engagement rate and reach by the hour a post went out."""
    return T.posting_hour_performance(_open(spark, root).content)


def sponsored_vs_organic(spark, root):
    """Sponsored against organic posts on reach, rates and engagements."""
    return T.sponsored_vs_organic(_open(spark, root).content)


def platform_virality(spark, root):
    """Platforms ranked by shares as a percentage of reach."""
    return T.platform_virality(_open(spark, root).content)


def platform_profile(spark, root):
    """Profile of posts by platform with mean reach, engagement and virality."""
    return T.platform_profile(_open(spark, root).content)


def content_type_profile(spark, root):
    """Profile of posts by content type with mean reach and rates."""
    return T.content_type_profile(_open(spark, root).content)


def compare_to_mean(spark, root):
    """Content types whose mean engagement rate beats the mean across types."""
    return T.compare_to_mean(T.content_type_profile(_open(spark, root).content))


def sponsored_lift(spark, root):
    """Reach lift of sponsored posts and engagement lift of organic posts."""
    return T.sponsored_lift(_open(spark, root).content)


def engagement_matrix(spark, root):
    """Mean engagement rate by platform and content type, one column per type."""
    return T.engagement_matrix(_open(spark, root).content)


def engagement_distribution(spark, root):
    """Five-number summary of engagement rate by platform and content type."""
    return T.engagement_distribution(_open(spark, root).content)


# ---------------------------------------------------------------------------
# Campaigns

def campaign_summary(spark, root):
    """One-row summary of paid campaign delivery and return on spend."""
    return C.campaign_summary(_open(spark, root).campaign_rows)


def roas_by_platform(spark, root):
    """Campaign return on spend and cost per acquisition by platform."""
    return C.roas_by_platform(_open(spark, root).campaign_rows)


def roas_by_objective(spark, root):
    """Campaign return on spend and conversion rate by objective."""
    return C.roas_by_objective(_open(spark, root).campaign_rows)


def top_campaigns(spark, root):
    """The fifteen campaigns with the most delivery revenue."""
    d = _open(spark, root)
    return C.top_campaigns(d.delivery, d.campaigns)


def budget_utilisation(spark, root):
    """Budget, spend and utilisation by campaign status over delivery rows."""
    return C.budget_utilisation(_open(spark, root).campaign_rows)


def budget_utilisation_per_campaign(spark, root):
    """Budget, spend and utilisation by campaign status, each campaign and its budget counted once."""
    return C.budget_utilisation(_open(spark, root).campaign_rows, per_campaign=True)


def monthly_campaign_trend(spark, root):
    """Active campaigns, spend, revenue and return on spend per month."""
    return C.monthly_campaign_trend(_open(spark, root).delivery)


def worst_campaigns(spark, root):
    """The ten campaigns returning least per euro spent, among loss makers."""
    d = _open(spark, root)
    return C.worst_campaigns(d.delivery, d.campaigns)


def campaign_pacing(spark, root):
    """Even daily budget and up to four check dates per campaign."""
    return D.campaign_pacing(_open(spark, root).campaigns)


def objective_conversion_lookup(spark, root):
    """Each campaign's expected conversion rate from its objective."""
    return D.objective_conversion_lookup(_open(spark, root).raw("campaigns"))


def business_keys(spark, root):
    """Prefixed, zero-padded business keys for every table key."""
    d = _open(spark, root)
    names = ("products", "campaigns", "posts", "campaign_daily", "customers", "purchases", "audience", "influencers")
    return D.business_keys({n: d.raw(n) for n in names})


def campaign_platform_profile(spark, root):
    """Profile of campaigns by platform from rounded totals."""
    return C.campaign_platform_profile(_open(spark, root).campaign_rows)


def campaign_objective_profile(spark, root):
    """Exact spend and revenue by objective, least efficient first."""
    return C.campaign_objective_profile(_open(spark, root).campaign_rows)


def campaign_spend_revenue(spark, root):
    """Exact spend, revenue and return on spend per campaign."""
    d = _open(spark, root)
    return C.campaign_spend_revenue(d.delivery, d.campaigns)


def roas_bands(spark, root):
    """Each campaign banded as on target, break-even or loss."""
    return C.roas_bands(campaign_spend_revenue(spark, root))


def break_even_summary(spark, root):
    """Campaigns at or above break-even, below it, and overall return on spend."""
    return C.break_even_summary(campaign_spend_revenue(spark, root))


def budget_reallocation(spark, root):
    """Projected return on spend after shifting spend between objectives."""
    return C.budget_reallocation(_open(spark, root).campaign_rows)


def campaign_profit(spark, root):
    """What every campaign cost and earned over its posts, advertising, creator fees and orders."""
    d = _open(spark, root)
    return C.campaign_profit(d.raw("campaigns"), d.posts, d.content, d.delivery, d.influencers, d.orders)


def claimed_revenue_check(spark, root):
    """Sales claimed by ad platforms and creators per campaign and month, next to the orders received."""
    d = _open(spark, root)
    return E.claimed_revenue_check(d.raw("campaigns"), d.raw("campaign_daily"), d.raw("influencers"), d.raw("purchases"))


def product_post_effect(spark, root):
    """Orders of a product in the week before and the week after each post that shows it."""
    d = _open(spark, root)
    return E.product_post_effect(d.raw("posts"), d.raw("purchases"), d.as_of)


def engagement_build_up(spark, root):
    """How much of their final engagement posts have 6 to 72 hours after publication."""
    d = _open(spark, root)
    return E.engagement_build_up(d.raw("posts"), d.raw("engagement"))


# ---------------------------------------------------------------------------
# Customers and retention

def second_order_paths(spark, root):
    """What first-time buyers order next and how soon, by product category."""
    d = _open(spark, root)
    return U.second_order_paths(d.raw("purchases"), d.raw("products"))


def rfm_scores(spark, root):
    """How recently, how often and for how much every buyer ordered, scored from 1 to 5."""
    d = _open(spark, root)
    ensure_checkpoint_dir(spark)
    return B.rfm_scores(B.buyer_totals(d.raw("purchases")).checkpoint(), d.raw("customers"))


def also_bought(spark, root):
    """For each product, the five products that the same people buy most."""
    d = _open(spark, root)
    ensure_checkpoint_dir(spark)
    return B.also_bought(B.product_buyers(d.raw("purchases"), d.raw("products"), d.raw("customers")).checkpoint(), d.raw("products"))


def revenue_forecast(spark, root):
    """Weekly revenue per sales channel: the next quarter forecast, and the last one as a test."""
    d = _open(spark, root)
    return B.revenue_forecast(d.raw("purchases"), d.as_of)


def revenue_restatement(spark, root):
    """How complete each month's revenue was as late orders kept arriving."""
    return U.revenue_restatement(_open(spark, root).raw("purchases"))


def revenue_by_channel(spark, root):
    """Customers, orders and revenue by acquisition channel, non-buyers included."""
    d = _open(spark, root)
    return U.revenue_by_channel(d.customers, d.orders)


def segment_performance(spark, root):
    """Customers, orders, revenue and lifetime value by segment."""
    d = _open(spark, root)
    return U.segment_performance(d.customers, d.orders)


def platform_category_sales(spark, root):
    """Orders, revenue and margin by sales channel and product category."""
    d = _open(spark, root)
    return U.platform_category_sales(d.orders, d.raw("products"))


def new_vs_returning(spark, root):
    """First-day orders against later orders."""
    return U.new_vs_returning(_open(spark, root).orders)


def monthly_order_trend(spark, root):
    """Orders, buyers, revenue, margin and returns per month."""
    return U.monthly_order_trend(_open(spark, root).orders)


def acquisition_cohorts(spark, root):
    """New customers, subscribers and mean age per join month and channel."""
    return U.acquisition_cohorts(_open(spark, root).customers)


def clv_by_segment_channel(spark, root):
    """Historic lifetime value by segment and acquisition channel."""
    d = _open(spark, root)
    return U.clv_by_segment_channel(d.customers, d.orders)


def repeat_purchase_bands(spark, root):
    """Buyers by number of orders placed, with shares."""
    return U.repeat_purchase_bands(_open(spark, root).raw("purchases"))


def churn_indicator(spark, root):
    """Share of customers at churn risk by segment and channel, non-buyers at risk."""
    d = _open(spark, root)
    return U.churn_indicator(d.customers, d.raw("purchases"), AS_OF)


def churn_by_segment(spark, root):
    """Share of customers at churn risk by segment."""
    d = _open(spark, root)
    return U.churn_by_segment(d.customers, d.raw("purchases"), AS_OF)


def top_customers(spark, root):
    """The fifty customers with the highest lifetime revenue."""
    d = _open(spark, root)
    return U.top_customers(d.customers, d.orders)


def channel_profile(spark, root):
    """Profile of acquisition channels with lifetime value and order frequency."""
    d = _open(spark, root)
    return U.channel_profile(d.customers, d.orders)


def segment_health(spark, root):
    """Revenue and customers per segment with a health class."""
    d = _open(spark, root)
    return U.segment_health(d.customers, d.orders)


def revenue_by_year_month(spark, root):
    """Orders, revenue and mean order value per calendar year and month."""
    return U.revenue_by_year_month(_open(spark, root).orders)


def category_segment_revenue(spark, root):
    """Orders and revenue by product category and customer segment."""
    d = _open(spark, root)
    return U.category_segment_revenue(d.orders, d.raw("products"), d.customers)


def cohort_activity(spark, root):
    """Active customers and share of cohort by join month and months since joining."""
    d = _open(spark, root)
    return U.cohort_activity(d.customers, d.raw("purchases"))


def customer_kpis(spark, root):
    """Headline customer figures and the upside of converting one-order customers."""
    d = _open(spark, root)
    return U.customer_kpis(d.customers, d.orders)


def approx_monthly_unique_customers(spark, root):
    """Exact orders and approximate distinct buyers per month."""
    return U.approx_monthly_unique_customers(_open(spark, root).raw("purchases"))


# ---------------------------------------------------------------------------
# Markets, influencers and audience

def revenue_by_country(spark, root):
    """Buyers, orders, revenue and margin by customer country."""
    d = _open(spark, root)
    return U.revenue_by_country(d.customers, d.orders)


def product_performance(spark, root):
    """Orders, units, revenue and margin per product, unsold products included."""
    d = _open(spark, root)
    return K.product_performance(d.products, d.orders)


def category_performance(spark, root):
    """Products, orders, revenue and margin rate by category."""
    d = _open(spark, root)
    return K.category_performance(d.products, d.orders)


def category_profile(spark, root):
    """Sold products by category with mean unit price and margin rate."""
    d = _open(spark, root)
    return K.category_profile(d.orders, d.raw("products"))


def margin_bands(spark, root):
    """Each category's margin rate banded as high, medium or low."""
    return K.margin_bands(category_profile(spark, root))


def influencer_roi(spark, root):
    """Every influencer partnership with tier, return on fee and cost per engagement."""
    return K.influencer_roi(_open(spark, root).influencers)


def influencer_tier_performance(spark, root):
    """Influencer results by follower tier."""
    return K.influencer_tier_performance(_open(spark, root).influencers)


def influencer_tier_profile(spark, root):
    """Influencer results for every tier in order, empty tiers as null rows."""
    return K.influencer_tier_profile(_open(spark, root).influencers)


def influencer_reach_points(spark, root):
    """Followers against engagement rate per influencer."""
    return K.influencer_reach_points(_open(spark, root).influencers)


def audience_growth(spark, root):
    """Follower growth per platform over the period."""
    return K.audience_growth(_open(spark, root).audience)


def audience_profile(spark, root):
    """Follower growth per platform, largest audience first."""
    return K.audience_profile(_open(spark, root).audience)


def follower_series(spark, root):
    """Follower totals over time per platform, in thousands."""
    return K.follower_series(_open(spark, root).audience)


def follower_flow_trend(spark, root):
    """New, lost and net followers per month and platform."""
    return K.follower_flow_trend(_open(spark, root).audience)


def follower_churn(spark, root):
    """Latest followers, losses as a share of gains, and the gain from cutting losses."""
    return K.follower_churn(_open(spark, root).audience)


def audience_demographics(spark, root):
    """Mean audience share per age band, raw and normalised."""
    return K.audience_demographics(_open(spark, root).raw("audience"))


# ---------------------------------------------------------------------------
# Headline figures

def share_of_total(spark, root):
    """Each group's share of reach, followers and revenue."""
    d = _open(spark, root)
    return I.share_of_total(d.content, d.audience, d.customers, d.orders)


def blended_roas(spark, root):
    """All order revenue over all campaign spend."""
    d = _open(spark, root)
    return I.blended_roas(d.orders, d.delivery)


def attributed_roas(spark, root):
    """Campaign-attributed order revenue over spend by platform and objective."""
    d = _open(spark, root)
    return I.attributed_roas(d.orders, d.raw("campaigns"), d.delivery)


def yoy_growth(spark, root):
    """Change on the previous year of revenue by country and reach by platform."""
    d = _open(spark, root)
    return I.yoy_growth(d.content, d.customers, d.orders)


# ---------------------------------------------------------------------------
# Profiles

def row_count_audit(spark, root):
    """Rows of every raw table as received, with a total."""
    return P.row_count_audit(_open(spark, root).raw_tables())


def null_profile(spark, root):
    """Null counts per raw table and column, where there are any."""
    return P.null_profile(_open(spark, root).raw_tables())


def orphan_audit(spark, root, out: str | None = None):
    """Check every reference between the raw tables, and put the rows that point to nothing in orphaned_rows."""
    ensure_checkpoint_dir(spark)
    tables = _open(spark, root).raw_tables()
    values = R.reference_values(tables).checkpoint()
    _publish(spark, "orphaned_rows", R.orphaned_rows(tables, values), out)
    return R.reference_report(values)


def numeric_distributions(spark, root):
    """Distribution summary and histogram of each churn feature."""
    d = _open(spark, root)
    rows = d.features.join(d.customers.select("CustomerID", "Age"), "CustomerID", "inner")
    cols = ("DaysSinceLastOrder", "TotalOrders", "TotalRevenue", "AvgOrderValue", "CustomerAge", "Age")
    return P.numeric_distributions(rows, cols)


def correlation_matrix(spark, root):
    """Pearson correlations between churn features and the label."""
    return P.correlation_matrix(_open(spark, root).model_frame, list(M.FEATURES) + ["IsChurned"])


def revenue_outliers(spark, root):
    """Orders whose revenue lies far outside the interquartile range."""
    return P.revenue_outliers(_open(spark, root).orders)


# ---------------------------------------------------------------------------
# Churn model

def customer_features(spark, root):
    """Order-history features of every buyer for churn modelling."""
    return _open(spark, root).features


def churn_labels(spark, root):
    """Churn label of each modelled customer."""
    return _open(spark, root).labels


def class_balance(spark, root):
    """Churned and active counts and shares of modelled customers."""
    return M.class_balance(_open(spark, root).labels)


def encode_categories(spark, root):
    """Integer codes of channel, segment and gender for modelled customers."""
    return _open(spark, root).coded_buyers.select("CustomerID", *[f"{c}_enc" for c in M.ENCODED])


def feature_matrix(spark, root):
    """Feature vector and label of each modelled customer."""
    return M.feature_matrix(_open(spark, root).model_frame)


def stratified_split(spark, root):
    """Seeded 80/20 split of modelled customers keeping class shares."""
    return M.stratified_split(_open(spark, root).labels)


def balanced_weights(spark, root):
    """Class weights balancing churned and active training rows."""
    return M.balanced_weights(M.stratified_split(_open(spark, root).labels))


def churn_holdout_labels(spark, root):
    """Leak-free churn labels: history up to 90 days before the reporting date, label from the 90 days after."""
    d = _open(spark, root)
    return M.holdout_labels(d.customers, d.orders, AS_OF, 90)[1]


def churn_by_channel(spark, root):
    """Churned share of modelled customers by acquisition channel."""
    d = _open(spark, root)
    return M.churn_by_channel(d.labels, d.customers)


# Rows of the model frame in one partition, and the fewest partitions.
TRAIN_ROWS, TRAIN_PARTITIONS = 250_000, 16


def _train(buyers: DataFrame, trees: int, depth: int, seed: int = 42, test: float = 0.2):
    """Split, weight and fit; returns (model, category lists, persisted model frame with IsTest).

    ``buyers`` holds history, profile and label and is best checkpointed. The
    model frame (one row per buyer, nine doubles) is persisted while trees grow;
    callers unpersist it when done. Blocks lost with an executor are recomputed.

    Each level of the trees is a pass over the frame, and in each pass every
    partition reports to the driver. So the number of partitions follows from the
    rows, not from the session's settings, which also keeps the forest the same
    wherever it is trained.
    """
    categories = M.category_lists(buyers)
    split = M.stratified_split(buyers.select("CustomerID", "IsChurned"), test, seed)
    frame = (
        M.model_frame(M.category_codes(buyers, categories))
        .join(split.select("CustomerID", "IsTest"), "CustomerID", "inner")
        .repartition(max(TRAIN_PARTITIONS, -(-buyers.count() // TRAIN_ROWS)), "CustomerID")
        .sortWithinPartitions("CustomerID")
        .persist()
    )
    weights = M.balanced_weights(frame)
    # two classes at most: a bounded broadcast
    train = frame.where(~F.col("IsTest")).join(F.broadcast(weights.select("IsChurned", "Weight")), "IsChurned", "inner").persist()
    model = M.train_churn_model(train, trees, depth, seed)
    train.unpersist()
    return model, categories, frame


def _model_name(d: MarketingData, trees: int, depth: int) -> str:
    return f"churn of {d.root} at {d.as_of}, {trees} trees of depth {depth}"


def train_scoring_model(d: MarketingData, trees: int = 50, depth: int = 4):
    """Train the churn forest on the data's buyers and keep it; returns (model, category lists)."""
    model, categories, frame = _train(d.buyers, trees, depth)
    frame.unpersist()
    save_model(model, categories, output_root(d.spark), _model_name(d, trees, depth))
    return model, categories


def scoring_model(d: MarketingData, trees: int = 50, depth: int = 4):
    """The churn forest kept for this data, trained only if there is none yet. :func:`churn_scoring` renews it."""
    kept = load_model(d.spark, output_root(d.spark), _model_name(d, trees, depth))
    return kept or train_scoring_model(d, trees, depth)


def _scores(d: MarketingData, model, categories) -> DataFrame:
    """Every buyer scored by ``model``, with the risk band and order history."""
    history = F.struct("DaysSinceLastOrder", "TotalOrders", "TotalRevenue", "AvgOrderValue").alias("history")
    return M.score_churn(model, M.model_frame(M.category_codes(d.buyers, categories), history)).select(
        "CustomerID",
        "ChurnProbability",
        "ChurnPrediction",
        M.risk_band("ChurnProbability").alias("ChurnRisk"),
        "history.DaysSinceLastOrder",
        "history.TotalOrders",
        F.col("history.TotalRevenue").cast("decimal(18,2)").alias("TotalRevenue"),
        "history.AvgOrderValue",
    )


def churn_scores(spark: SparkSession, root, trees: int = 50, depth: int = 4) -> DataFrame:
    """Predictions of the kept forest for every buyer in customers: probability, prediction, risk band and history."""
    d = _open(spark, root)
    return _scores(d, *scoring_model(d, trees, depth))


def write_predictions(spark: SparkSession, scored: DataFrame, out: str | None = None) -> DataFrame:
    """Replace table churn_predictions with the scored buyers and return it read back."""
    cols = ["CustomerID", "ChurnProbability", "ChurnPrediction", "ChurnRisk", "DaysSinceLastOrder", "TotalOrders", "TotalRevenue", "AvgOrderValue"]
    return _publish(spark, "churn_predictions", scored.select(*cols), out)


def churn_scoring(spark, root, out: str | None = None):
    """Train and keep the churn forest, and publish table churn_predictions (one row per buyer)."""
    d = _open(spark, root)
    return write_predictions(spark, _scores(d, *train_scoring_model(d)), out)


def churn_evaluation(spark, root, trees: int = 100, depth: int = 6):
    """Hold-out report of the forest: per-class scores, accuracy, ROC AUC, confusion counts, importances."""
    model, _, frame = _train(_open(spark, root).buyers, trees, depth)
    return _evaluation(spark, model, frame)


def model_risk_distribution(spark, root):
    """Buyers per churn risk band as scored by the trained forest, all bands listed."""
    return M.risk_distribution(churn_scores(spark, root))


def _banded(d: MarketingData) -> DataFrame:
    return churn_scores(d.spark, d).select("CustomerID", "ChurnProbability", "ChurnRisk")


def model_top_churn_risks(spark, root, n: int = 10):
    """The buyers the trained forest rates most likely to churn, with orders and revenue."""
    d = _open(spark, root)
    return M.top_churn_risks(_banded(d), d.buyers, n)


def model_revenue_at_risk(spark, root, retained: float = 0.3):
    """Customers, revenue, recency and protectable revenue per risk band of the trained forest."""
    d = _open(spark, root)
    return M.revenue_at_risk(_banded(d), d.buyers, retained)


def model_win_back_list(spark, root):
    """Every buyer the trained forest puts in the high-risk band, for a win-back campaign."""
    d = _open(spark, root)
    return M.win_back_list(_banded(d), d.customers, d.buyers)


def feature_importance(spark, root, trees: int = 50, depth: int = 4):
    """Impurity importance of each churn feature in the scoring forest, ascending."""
    model, _ = scoring_model(_open(spark, root), trees, depth)
    return M.feature_importance_frame(spark, model)


def churn_holdout_evaluation(spark, root, trees: int = 100, depth: int = 6):
    """Hold-out report of a forest trained on leak-free labels (history before, label after the cut-off)."""
    d = _open(spark, root)
    ensure_checkpoint_dir(spark)
    feats, labels = M.holdout_labels(d.customers, d.orders, AS_OF, 90)
    buyers = M.modelled_buyers(d.customers, feats).join(labels.select("CustomerID", "IsChurned"), "CustomerID").checkpoint()
    model, _, frame = _train(buyers, trees, depth)
    return _evaluation(spark, model, frame)


QUARTER_ENDS = ("2025-03-31", "2025-06-30", "2025-09-30", "2025-12-31", "2026-03-31")
HISTORY_COLUMNS = ("CustomerID", "OrderDate", "Revenue", "IsReturn")


def _quarter_model_name(d: MarketingData, quarter_end: str) -> str:
    return f"churn of {d.root} for {quarter_end}"


def churn_quarterly_refresh(spark, root, quarter_ends=QUARTER_ENDS, days: int = 90):
    """Train a churn forest per quarter on the buyers of the quarter before, keep it, and test it.

    Features come from orders up to a quarter's end, labels from the ``days``
    after it. One row per tested quarter: buyers, those who churned, and the
    areas under the ROC curve of the forest and of recency alone.
    """
    d = _open(spark, root)
    history = M.history_at(d.orders.select(*HISTORY_COLUMNS), quarter_ends)
    late = F.col("NextOrderDate").isNull() | (F.datediff("NextOrderDate", "AsOf") > days)
    labelled = M.modelled_buyers(d.customers, history).select("*", late.cast("long").alias("IsChurned"))
    path = fresh_subdir(output_root(spark) + "/churn_history", "run")
    labelled.write.partitionBy("AsOf").parquet(path)
    kept = spark.read.schema(labelled.schema).parquet(path)
    rows = []
    for before, now in zip(quarter_ends, quarter_ends[1:]):
        learn, test = (kept.where(F.col("AsOf") == F.to_date(F.lit(q))) for q in (before, now))
        learners = learn.count()
        counts = test.agg(F.count(F.lit(1)).alias("Buyers"), F.coalesce(F.sum("IsChurned"), F.lit(0)).alias("Churned"))
        auc = spark.range(1).select(F.lit(None).cast("double").alias("AUC"))
        if learners:
            model, categories, frame = _train(learn, 50, 4, test=0.0)
            frame.unpersist()
            save_model(model, categories, output_root(spark), _quarter_model_name(d, now))
            scored = M.score_churn(model, M.model_frame(M.category_codes(test, categories)))
            auc = M.roc_auc(scored, score="RawProbability", places=None)
        recency = M.roc_auc(test, score="DaysSinceLastOrder", places=None)
        rows.append(
            counts.crossJoin(recency.withColumnRenamed("AUC", "RecencyAuc")).crossJoin(auc.withColumnRenamed("AUC", "RocAuc")).select(
                F.to_date(F.lit(now)).alias("QuarterEnd"), F.lit(learners).cast("long").alias("TrainBuyers"),
                "Buyers", "Churned", "RecencyAuc", "RocAuc",
            )
        )
    return reduce(DataFrame.unionByName, rows)


def churn_risk_changes(spark, root, quarter_end: str = QUARTER_ENDS[-1], today: str = "2026-05-31"):
    """Score all buyers with the forest kept for a quarter, at its end and ``today``, and flag new high risks.

    The forest is loaded; :func:`churn_quarterly_refresh` trains it, and runs first if it never did.
    """
    d = _open(spark, root)
    name = _quarter_model_name(d, quarter_end)
    kept = load_model(spark, output_root(spark), name)
    if kept is None:
        churn_quarterly_refresh(spark, d)
        kept = load_model(spark, output_root(spark), name)
    model, categories = kept
    history = M.modelled_buyers(d.customers, M.history_at(d.orders.select(*HISTORY_COLUMNS), (quarter_end, today)))
    coded = M.category_codes(history.withColumn("IsChurned", F.lit(0)), categories)
    scored = M.score_churn(model, M.model_frame(coded, "AsOf", "LastOrderDate"))
    then, now = (F.col("AsOf") == F.to_date(F.lit(day)) for day in (quarter_end, today))
    both = scored.groupBy("CustomerID").agg(
        F.max("LastOrderDate").alias("LastOrderDate"),
        F.max(F.when(then, F.col("ChurnProbability"))).alias("ProbabilityBefore"),
        F.max(F.when(now, F.col("ChurnProbability"))).alias("Probability"),
    )
    high = M.RISK_BANDS[-1]
    return both.select(
        "CustomerID",
        "LastOrderDate",
        "ProbabilityBefore",
        M.risk_band("ProbabilityBefore").alias("RiskBefore"),
        "Probability",
        M.risk_band("Probability").alias("Risk"),
    ).withColumn("Alert", (F.col("Risk") == high) & ~F.col("RiskBefore").eqNullSafe(high))


def _evaluation(spark, model, frame):
    """Metric rows of a fitted forest on the test part of its persisted model frame."""
    test = M.score_churn(model, frame.where(F.col("IsTest"))).persist()
    test.count()
    frame.unpersist()
    report = M.classification_report(test)
    per_class = report.where(F.col("Class").isin("Active", "Churned")).select(
        "Class",
        F.explode(
            F.array(
                F.struct(F.lit("precision").alias("Metric"), F.col("Precision").alias("Value")),
                F.struct(F.lit("recall").alias("Metric"), F.col("Recall").alias("Value")),
                F.struct(F.lit("f1").alias("Metric"), F.col("F1").alias("Value")),
                F.struct(F.lit("support").alias("Metric"), F.col("Support").cast("double").alias("Value")),
            )
        ).alias("m"),
    ).select("m.Metric", "Class", "m.Value")
    means = report.where(F.col("Class").isin("macro avg", "weighted avg")).select(
        "Class",
        F.explode(
            F.array(
                F.struct(F.lit("precision").alias("Metric"), F.col("Precision").alias("Value")),
                F.struct(F.lit("recall").alias("Metric"), F.col("Recall").alias("Value")),
                F.struct(F.lit("f1").alias("Metric"), F.col("F1").alias("Value")),
            )
        ).alias("m"),
    ).select("m.Metric", "Class", "m.Value")
    acc = report.where(F.col("Class") == "accuracy").select(F.lit("accuracy").alias("Metric"), F.lit("all").alias("Class"), F.col("F1").alias("Value"))
    auc = M.roc_auc(test, score="RawProbability").select(F.lit("roc_auc").alias("Metric"), F.lit("all").alias("Class"), F.col("AUC").alias("Value"))
    cm = M.confusion_counts(test).select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("Metric"), F.col(n).cast("double").alias("Value")) for n in ("tn", "fp", "fn", "tp")])).alias("m")
    ).select("m.Metric", F.lit("all").alias("Class"), "m.Value")
    imp = M.feature_importance_frame(spark, model).select(
        F.col("Feature").alias("Metric"), F.lit("feature").alias("Class"), F.col("Importance").alias("Value")
    )
    return per_class.unionByName(means).unionByName(acc).unionByName(auc).unionByName(cm).unionByName(imp)


# ---------------------------------------------------------------------------
# Publishing

def dashboard_refresh(spark, root, out: str | None = None):
    """Load the analysis tables and fresh predictions and publish them as tables that SQL finds by name."""
    load_marketing_tables(spark, root, out).collect()
    churn_scoring(spark, root, out)
    names = list(_open(spark, root).analysis_tables()) + ["churn_predictions"]
    database = spark.catalog.currentDatabase()
    parts = [spark.sql(f"SELECT '{n}' AS ViewName, count(*) AS Rows FROM `{database}`.`{n}`") for n in names]
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


# The nightly reports and the columns that identify a row of each.
NIGHTLY_REPORTS = {
    content_summary: (),
    platform_performance: ("Platform",),
    content_type_performance: ("ContentType",),
    top_posts: ("PostID",),
    bottom_posts: ("PostID",),
    monthly_content_trend: ("YearMonth", "Platform"),
    posting_hour_performance: ("PostHour",),
    sponsored_vs_organic: ("IsSponsored",),
    campaign_summary: (),
    roas_by_platform: ("Platform",),
    roas_by_objective: ("Objective",),
    top_campaigns: ("CampaignID",),
    budget_utilisation: ("Status",),
    monthly_campaign_trend: ("YearMonth",),
    worst_campaigns: ("CampaignID",),
    revenue_by_channel: ("AcqChannel",),
    segment_performance: ("Segment",),
    platform_category_sales: ("Platform", "Category"),
    new_vs_returning: ("CustomerType",),
    monthly_order_trend: ("YearMonth",),
    acquisition_cohorts: ("CohortMonth", "AcqChannel"),
    clv_by_segment_channel: ("Segment", "AcqChannel"),
    repeat_purchase_bands: ("OrderBand",),
    churn_indicator: ("Segment", "AcqChannel"),
    top_customers: ("CustomerID",),
    revenue_by_country: ("Country", "CountryCode"),
    product_performance: ("ProductID",),
    category_performance: ("Category",),
    influencer_roi: ("InfluencerID",),
    influencer_tier_performance: ("Tier",),
    audience_growth: ("Platform",),
}


def publish_reports(spark, root, out: str | None = None, parallel: int = 4):
    """Nightly reporting: load the analysis tables, run every report on them, and store each under its name.

    The raw tables are read once, by the load. One row per report: its rows, and
    the sum of its numbers outside the key, to compare runs by.
    """
    out = out or output_root(spark)
    loaded = LoadedData(spark, write_tables(MarketingData(spark, root).analysis_tables(), out, parallel))
    stored = write_tables({job.__name__: job(spark, loaded) for job in NIGHTLY_REPORTS}, out, parallel)
    return reduce(
        DataFrame.unionByName,
        [P.control_total(job.__name__, stored[job.__name__], key) for job, key in NIGHTLY_REPORTS.items()],
    )


# Layout of each published table for the lookups dashboards make.
CLUSTERING = (
    ("posts", ("PostDate", "Platform")),
    ("engagement", ("PostID", "Platform")),
    ("campaign_performance", ("CampaignID", "Date")),
    ("orders", ("CustomerID", "ProductID", "OrderDate")),
    ("audience", ("Platform",)),
)


def write_clustered_tables(spark, root, out: str | None = None):
    """Write five analysis tables range-partitioned and sorted by their lookup columns.

    Range partitioning gives each file a narrow, disjoint key range and the sort
    orders rows inside it, so Parquet min/max statistics let readers skip files
    and row groups for lookups on those columns.
    """
    d = _open(spark, root)
    tables = d.analysis_tables()
    base = (out or output_root(spark)) + "/clustered"
    rows = []
    for name, cols in CLUSTERING:
        df = tables[name]
        path = fresh_subdir(f"{base}/{name}", "run")
        # equal days and platforms of posts may spread over several ranges
        write_clustered(df, path, [*cols, "PostID"] if name == "posts" else cols)
        back = spark.read.parquet(path)
        rows.append(back.agg(F.count(F.lit(1)).alias("Rows")).select(F.lit(name).alias("TableName"), F.lit(", ".join(cols)).alias("ClusterColumns"), "Rows"))
    res = rows[0]
    for r in rows[1:]:
        res = res.unionByName(r)
    return res


def write_clustered(df: DataFrame, path: str, cluster_by, partitions: int | None = None, partition_by=None) -> None:
    """Write ``df`` to the new folder ``path``, range-partitioned and sorted by ``cluster_by``.

    Without ``partitions`` the number of ranges is left to adaptive execution.
    ``partition_by`` additionally splits the files into one folder per value of
    those (low-cardinality) columns, so readers prune whole folders.
    """
    cols = list(cluster_by)
    parts = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    writer = parts.sortWithinPartitions(*cols).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_encoding(spark, root):
    """The orders table encoded for plain consumers."""
    from mktlens.sources.encoding import export_encoding as encode

    return encode(_open(spark, root).orders)


def key_findings(spark, root):
    """One-row executive summary across content, campaigns, customers, influencers and the churn model."""
    d = _open(spark, root)
    ensure_checkpoint_dir(spark)
    model, categories = scoring_model(d)
    split = M.stratified_split(d.buyers.select("CustomerID", "IsChurned")).select("CustomerID", "IsTest")
    scores = (
        M.score_churn(model, M.model_frame(M.category_codes(d.buyers, categories)))
        .join(split, "CustomerID")
        .select("CustomerID", "IsChurned", "IsTest", "RawProbability", "ChurnProbability")
        .checkpoint()
    )
    model_auc = M.roc_auc(scores.where("IsTest"), score="RawProbability")
    return I.key_findings(
        T.platform_performance(d.content),
        T.content_type_profile(d.content),
        U.channel_profile(d.customers, d.orders),
        K.influencer_tier_performance(d.influencers),
        T.content_summary(d.content),
        C.campaign_summary(d.campaign_rows),
        C.break_even_summary(C.campaign_spend_revenue(d.campaign_performance, d.campaigns)),
        d.orders,
        d.customers,
        d.influencers,
        d.labels,
        scores,
        model_auc,
    )


# ---------------------------------------------------------------------------
# Row counts of the published tables, in plain SQL over the raw tables.

def _counts_sql(named: dict[str, str], name_col: str) -> str:
    """SQL counting the rows of each named source."""
    from mktlens.functions import sqltext as S

    ctes = S.with_ctes(*S.CONTENT_CTES, S.PERF_CTE, S.ORDERS_CTE, S.AUDIENCE_CTE, S.campaigns_cte())
    rows = "\nUNION ALL\n".join(f"SELECT '{n}' AS {name_col}, count(*) AS Rows FROM ({q})" for n, q in named.items())
    return ctes + rows + "\n"


_TABLE_SOURCES = {
    "products": "SELECT * FROM products",
    "campaigns": "SELECT * FROM camp_c",
    "posts": "SELECT * FROM posts_c",
    "engagement": "SELECT * FROM eng_c",
    "campaign_performance": "SELECT * FROM perf_c",
    "orders": "SELECT * FROM orders_c",
    "audience": "SELECT * FROM aud_b",
    "influencers": "SELECT * FROM influencers",
    "calendar": "SELECT * FROM range(CAST(DATE '2026-06-30' - least((SELECT min(PostDate) FROM posts), "
    "(SELECT min(OrderDate) FROM purchases), (SELECT min(Date) FROM campaign_daily)) AS BIGINT) + 1)",
    "customers": "SELECT * FROM customers",
}

LOAD_MARKETING_TABLES_SQL = _counts_sql(_TABLE_SOURCES, "TableName")

DASHBOARD_REFRESH_SQL = _counts_sql(
    {**_TABLE_SOURCES, "churn_predictions": "SELECT DISTINCT o.CustomerID FROM orders_c o JOIN customers c ON o.CustomerID = c.CustomerID"},
    "ViewName",
)

WRITE_CLUSTERED_TABLES_SQL = (
    "SELECT c.TableName, k.ClusterColumns, c.Rows FROM ("
    + _counts_sql({n: _TABLE_SOURCES[n] for n, _ in CLUSTERING}, "TableName")
    + ") c JOIN (VALUES "
    + ", ".join(f"('{n}', '{', '.join(cols)}')" for n, cols in CLUSTERING)
    + ") k(TableName, ClusterColumns) ON c.TableName = k.TableName\n"
)
