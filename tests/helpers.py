"""Small helpers to build typed DataFrames from made-up rows."""

from datetime import date, datetime, timezone
from decimal import Decimal

from nightjar import catalog


def make(spark, table: str, rows: list[dict]):
    """A DataFrame with the declared schema of ``table``; missing columns are NULL."""
    schema = catalog.struct_type(table)
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def d(text: str) -> date:
    return date.fromisoformat(text)


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def dec(text: str) -> Decimal:
    return Decimal(text)
