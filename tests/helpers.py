"""Building small raw tables by hand for edge-case tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

from mktlens.schemas import RAW_SCHEMAS, RAW_TABLES


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def raw(spark, table: str, rows: list[dict]):
    """A raw table with its declared schema; unspecified columns are NULL."""
    schema = RAW_SCHEMAS[table]
    data = []
    for r in rows:
        vals = []
        for f in schema.fields:
            v = r.get(f.name)
            if v is not None and f.dataType.typeName() == "decimal":
                v = Decimal(str(v))
            vals.append(v)
        data.append(tuple(vals))
    return spark.createDataFrame(data, schema)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalise(rows, places: int = 6):
    """Rows as sorted tuples with decimals and doubles rounded, for order-free comparison."""

    def norm(v):
        if v is None:
            return None
        if isinstance(v, float) or hasattr(v, "as_tuple"):
            return round(float(v), places)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v

    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
