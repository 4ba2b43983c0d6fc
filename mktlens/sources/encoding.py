"""Encoding a table for plain consumers that know no boolean or date types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType


def export_encoding(df: DataFrame) -> DataFrame:
    """Booleans become bigint 1/0 (NULL kept); dates become 'yyyy-MM-dd' text, NULL as ''.

    Driven by the schema, so it applies to any table; column order is kept.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, BooleanType):
            c = c.cast("long")
        elif isinstance(f.dataType, DateType):
            c = F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(""))
        cols.append(c.alias(f.name))
    return df.select(*cols)


EXPORT_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT OrderID, CustomerID, ProductID, Platform, OrderDate, Quantity, UnitPrice, IsReturn, CampaignID FROM purchases)
SELECT o.OrderID, o.CustomerID, o.ProductID, o.Platform, coalesce(strftime(o.OrderDate, '%Y-%m-%d'), '') AS OrderDate,
       o.Quantity, o.UnitPrice, CAST(o.Quantity * o.UnitPrice AS DECIMAL(18,2)) AS Revenue,
       CAST(round(o.Quantity * o.UnitPrice * p.MarginPct, 2) AS DECIMAL(18,2)) AS Margin,
       CAST(o.IsReturn AS BIGINT) AS IsReturn, o.CampaignID
FROM o LEFT JOIN products p ON o.ProductID = p.ProductID
"""
