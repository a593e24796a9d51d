"""The warehouse tables for outside analysts: pseudonyms for people, no personal data.

A pseudonym is the HMAC-SHA-256 of an id under the caller's secret.  Equal ids have the same pseudonym
in every table and run, so joins and groups give the same figures as with ids.  Without
the secret, trying every possible id does not lead back to one.

Ship names and addresses go, like everything else about a person; only the columns in ``PUBLISHED`` are
released.  The secret becomes part of the query plan.  Where plans or event logs are kept, they
need the same protection as the secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar import catalog
from nightjar.plans.exports import publish

HMAC_BLOCK = 64
SHORTEST_SECRET = 16

# Warehouse table -> published columns.  (kind, column) stands for the pseudonym of an id.
PUBLISHED = {
    "suppliers": ["supplierID", "companyName", "country"],
    "categories": ["categoryID", "categoryName", "description"],
    "products": catalog.columns("products"),
    "employees": [("employee", "employeeID"), "title", "country", ("reportsTo", "reportsTo")],
    "order_headers": [
        "orderID", ("customer", "customerID"), ("employee", "employeeID"),
        "orderDate", "requiredDate", "shippedDate", "shipVia", "freight", "shipCountry",
    ],
    "order_details": catalog.columns("order_details"),
}

# Source columns that hold ids, names, dates of birth, places, numbers, pictures or notes of persons.
PERSONAL = {
    "customerID", "employeeID", "lastName", "firstName", "titleOfCourtesy", "birthDate", "hireDate", "contactName",
    "contactTitle", "address", "city", "region", "postalCode", "phone", "fax", "homePhone", "homePage", "extension",
    "photo", "photoPath", "notes", "shipName", "shipAddress", "shipCity", "shipRegion", "shipPostalCode",
}


class PersonalDataFound(ValueError):
    """A table to be published holds personal columns; nothing was released."""


def pseudonym(column: str, kind: str, secret: bytes) -> Column:
    """HMAC-SHA-256 (RFC 2104) of ``kind:id`` in hex; NULL stays NULL.  Built-in functions only."""
    if len(secret) < SHORTEST_SECRET:
        raise ValueError(f"the secret needs at least {SHORTEST_SECRET} bytes")
    if len(secret) > HMAC_BLOCK:
        from hashlib import sha256

        secret = sha256(secret).digest()
    key = secret.ljust(HMAC_BLOCK, b"\0")
    inner, outer = (F.unhex(F.lit(bytes(b ^ pad for b in key).hex())) for pad in (0x36, 0x5C))
    message = F.encode(F.concat(F.lit(f"{kind}:"), F.col(column).cast("string")), "UTF-8")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)


def pseudonymous_table(df: DataFrame, table: str, secret: bytes) -> DataFrame:
    """The columns of ``table`` that may be published, with pseudonyms for customers and employees."""
    person = {"customerID": "customer", "employeeID": "employee", "reportsTo": "employee"}
    columns = [c if isinstance(c, str) else pseudonym(c[1], person[c[1]], secret).alias(c[0]) for c in PUBLISHED[table]]
    return df.select(*columns)


def check_release(outputs: dict[str, DataFrame]) -> None:
    """Raise if a table to be published has a personal column, whatever the case of its name."""
    personal = {c.lower() for c in PERSONAL}
    found = [f"{name}.{c}" for name, df in outputs.items() for c in df.columns if c.lower() in personal]
    if found:
        raise PersonalDataFound(f"not published, personal columns: {', '.join(found)}")


def publish_pseudonymous(
    spark: SparkSession, staged: dict[str, DataFrame], secret: bytes, root: str, database: str = "datamart_pseudonymous"
) -> DataFrame:
    """Publish the six staged tables, replacing earlier output, and return the published orders."""
    outputs = {catalog.EXPORTS[name]: pseudonymous_table(df, name, secret) for name, df in staged.items()}
    check_release(outputs)
    publish(spark, outputs, root, f"{root.rstrip('/')}/warehouse", database)
    return spark.table(f"`{database}`.`{catalog.EXPORTS['order_headers']}`")
