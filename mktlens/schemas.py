"""Declared schemas of the raw marketing tables.

Reading with a declared schema keeps every job independent of what a file
happens to contain, and lets Spark skip schema inference on large inputs.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(18, 4)


def _struct(*cols):
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


PRODUCTS = _struct(
    ("ProductID", LongType()),
    ("ProductName", StringType()),
    ("Category", StringType()),
    ("Price", MONEY),
    ("MarginPct", RATE),
    ("LaunchDate", DateType()),
    ("IsActive", BooleanType()),
)

CAMPAIGNS = _struct(
    ("CampaignID", LongType()),
    ("Platform", StringType()),
    ("Objective", StringType()),
    ("StartDate", DateType()),
    ("DurationDays", LongType()),
    ("Budget", MONEY),
    ("TargetAudience", StringType()),
    ("Industry", StringType()),
)

POSTS = _struct(
    ("PostID", LongType()),
    ("Platform", StringType()),
    ("ContentType", StringType()),
    ("PostDate", DateType()),
    ("PostTime", StringType()),
    ("Caption", StringType()),
    ("Hashtags", LongType()),
    ("Reach", LongType()),
    ("Impressions", LongType()),
    ("CampaignID", LongType()),
    ("ProductID", LongType()),
)

ENGAGEMENT = _struct(
    ("EngagementID", LongType()),
    ("PostID", LongType()),
    ("SnapshotAt", TimestampType()),
    ("Likes", LongType()),
    ("Comments", LongType()),
    ("Shares", LongType()),
    ("Saves", LongType()),
    ("Clicks", LongType()),
    ("VideoViews", LongType()),
)

CAMPAIGN_DAILY = _struct(
    ("PerfID", LongType()),
    ("CampaignID", LongType()),
    ("Date", DateType()),
    ("Spend", MONEY),
    ("Impressions", LongType()),
    ("Clicks", LongType()),
    ("Conversions", LongType()),
    ("Revenue", MONEY),
)

CUSTOMERS = _struct(
    ("CustomerID", LongType()),
    ("FirstName", StringType()),
    ("LastName", StringType()),
    ("Email", StringType()),
    ("Country", StringType()),
    ("CountryCode", StringType()),
    ("AcqChannel", StringType()),
    ("Segment", StringType()),
    ("JoinDate", DateType()),
    ("Age", LongType()),
    ("Gender", StringType()),
    ("IsSubscribed", BooleanType()),
)

PURCHASES = _struct(
    ("OrderID", LongType()),
    ("CustomerID", LongType()),
    ("ProductID", LongType()),
    ("Platform", StringType()),
    ("OrderDate", DateType()),
    ("Quantity", LongType()),
    ("UnitPrice", MONEY),
    ("IsReturn", BooleanType()),
    ("CampaignID", LongType()),
    ("LoadedAt", TimestampType()),
)

INFLUENCERS = _struct(
    ("InfluencerID", LongType()),
    ("Handle", StringType()),
    ("Platform", StringType()),
    ("Followers", LongType()),
    ("EngagementRate", RATE),
    ("Fee", MONEY),
    ("Impressions", LongType()),
    ("Clicks", LongType()),
    ("Conversions", LongType()),
    ("Revenue", MONEY),
    ("CampaignID", LongType()),
    ("PostDate", DateType()),
    ("Industry", StringType()),
)

AUDIENCE = _struct(
    ("AudienceID", LongType()),
    ("Platform", StringType()),
    ("Date", DateType()),
    ("NewFollowers", LongType()),
    ("LostFollowers", LongType()),
    ("Reach18_24", RATE),
    ("Reach25_34", RATE),
    ("Reach35_44", RATE),
    ("Reach45Plus", RATE),
    ("TopCountry", StringType()),
)

ACCOUNTS = _struct(
    ("Platform", StringType()),
    ("Handle", StringType()),
    ("OpeningFollowers", LongType()),
    ("OpeningDate", DateType()),
)

RAW_SCHEMAS = {
    "products": PRODUCTS,
    "campaigns": CAMPAIGNS,
    "posts": POSTS,
    "engagement": ENGAGEMENT,
    "campaign_daily": CAMPAIGN_DAILY,
    "customers": CUSTOMERS,
    "purchases": PURCHASES,
    "influencers": INFLUENCERS,
    "audience": AUDIENCE,
    "accounts": ACCOUNTS,
}

RAW_TABLES = tuple(RAW_SCHEMAS)
