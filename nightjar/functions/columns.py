"""Column expressions shared by the plans.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightjar.catalog import REVENUE

SECONDS_PER_DAY = 86_400


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_revenue(price="unitPrice", discount="discount", quantity="quantity") -> Column:
    """Net-of-discount line revenue, exact decimal.

    (price - round(price * discount, 6)) * quantity.  The discount amount is
    rounded half away from zero to six decimals before the subtraction; NULL if
    any input is NULL.
    """
    p, d, q = _c(price), _c(discount), _c(quantity)
    return ((p - F.round(p * d, 6)) * q).cast(REVENUE)


def list_amount(price="unitPrice", quantity="quantity") -> Column:
    """price * quantity before any discount, exact decimal."""
    return (_c(price) * _c(quantity)).cast(REVENUE)


def weighted(value, copies="copies") -> Column:
    """A per-line decimal amount multiplied by the number of identical copies."""
    return (_c(value) * _c(copies)).cast(REVENUE)


def month_start(date) -> Column:
    return F.trunc(_c(date), "month")


def month_label(date) -> Column:
    """First day of the date's month as ``yyyy-MM-dd`` text; NULL stays NULL."""
    return F.trunc(_c(date), "month").cast("string")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone.

    Whole seconds since the epoch divided by 86400 and floored: the quotient is
    at least 1/86400 away from the next integer, far above double rounding
    error, so the day number is exact.
    """
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(SECONDS_PER_DAY)).cast("int"))


def employee_name(last="lastName", first="firstName") -> Column:
    """``Last, First``; NULL when either part is NULL."""
    return F.concat(_c(last), F.lit(", "), _c(first))


def key_text(col) -> Column:
    """A key value as text: integers in plain decimal, strings unchanged."""
    return _c(col).cast("string")


def normalized_name(col) -> Column:
    """NFKC-normalized, fully case-folded, trimmed, blank-collapsed text.

    Spark has no NFKC or full case folding built in, so this is the one place
    a vectorized (Arrow) pandas UDF is used; it touches one short column.
    """
    from nightjar.functions.text import fold_name

    return fold_name(_c(col))
