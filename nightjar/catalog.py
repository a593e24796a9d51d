"""Declared model of the order system: schemas, keys, foreign keys, load order.

Schemas are DDL strings so that they can be applied by column name to any
source (parquet, CSV read as text, JDBC).  Ids are 64-bit, money is
``decimal(18,4)``, discount ``decimal(5,4)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

MONEY = "decimal(18,4)"
DISCOUNT = "decimal(5,4)"
REVENUE = "decimal(38,6)"

# Column lists in declared order, as (name, Spark SQL type).
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "sales_regions": [("regionID", "bigint"), ("regionDescription", "string")],
    "territories": [
        ("territoryID", "string"),
        ("territoryDescription", "string"),
        ("regionID", "bigint"),
    ],
    "suppliers": [
        ("supplierID", "bigint"),
        ("companyName", "string"),
        ("contactName", "string"),
        ("contactTitle", "string"),
        ("address", "string"),
        ("city", "string"),
        ("region", "string"),
        ("postalCode", "string"),
        ("country", "string"),
        ("phone", "string"),
        ("fax", "string"),
        ("homePage", "string"),
    ],
    "shippers": [("shipperID", "bigint"), ("companyName", "string"), ("phone", "string")],
    "categories": [
        ("categoryID", "bigint"),
        ("categoryName", "string"),
        ("description", "string"),
        ("picture", "string"),
    ],
    "products": [
        ("productID", "bigint"),
        ("productName", "string"),
        ("supplierID", "bigint"),
        ("categoryID", "bigint"),
        ("quantityPerUnit", "string"),
        ("unitPrice", MONEY),
        ("unitsInStock", "int"),
        ("unitsOnOrder", "int"),
        ("reorderLevel", "int"),
        ("discontinued", "int"),
    ],
    "customers": [
        ("customerID", "string"),
        ("companyName", "string"),
        ("contactName", "string"),
        ("contactTitle", "string"),
        ("address", "string"),
        ("city", "string"),
        ("region", "string"),
        ("postalCode", "string"),
        ("country", "string"),
        ("phone", "string"),
        ("fax", "string"),
    ],
    "employees": [
        ("employeeID", "bigint"),
        ("lastName", "string"),
        ("firstName", "string"),
        ("title", "string"),
        ("titleOfCourtesy", "string"),
        ("birthDate", "date"),
        ("hireDate", "date"),
        ("address", "string"),
        ("city", "string"),
        ("region", "string"),
        ("postalCode", "string"),
        ("country", "string"),
        ("homePhone", "string"),
        ("extension", "string"),
        ("photo", "string"),
        ("notes", "string"),
        ("reportsTo", "bigint"),
        ("photoPath", "string"),
    ],
    "order_headers": [
        ("orderID", "bigint"),
        ("customerID", "string"),
        ("employeeID", "bigint"),
        ("orderDate", "date"),
        ("requiredDate", "date"),
        ("shippedDate", "date"),
        ("shipVia", "bigint"),
        ("freight", MONEY),
        ("shipName", "string"),
        ("shipAddress", "string"),
        ("shipCity", "string"),
        ("shipRegion", "string"),
        ("shipPostalCode", "string"),
        ("shipCountry", "string"),
        ("extracted_at", "timestamp"),
    ],
    "order_details": [
        ("orderID", "bigint"),
        ("productID", "bigint"),
        ("unitPrice", MONEY),
        ("quantity", "int"),
        ("discount", DISCOUNT),
        ("extracted_at", "timestamp"),
    ],
    "employee_territories": [("employeeID", "bigint"), ("territoryID", "string")],
}

# The five value columns that identify an order line (the table has no key).
LINE_KEY = ["orderID", "productID", "unitPrice", "quantity", "discount"]

# Order header columns other than the delivery timestamp.
ORDER_VALUE_COLUMNS = [c for c, _ in SCHEMAS["order_headers"] if c != "extracted_at"]


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str

    @property
    def name(self) -> str:
        return f"{self.child}.{self.column} -> {self.parent}.{self.parent_column}"


@dataclass(frozen=True)
class TableSpec:
    name: str
    load_key: tuple[str, ...]
    primary_key: bool
    feed: bool = False  # delivered as a nightly feed with an extracted_at column


# Load order: parents before children.
TABLES: list[TableSpec] = [
    TableSpec("sales_regions", ("regionID",), True),
    TableSpec("territories", ("territoryID",), True),
    TableSpec("suppliers", ("supplierID",), True),
    TableSpec("shippers", ("shipperID",), True),
    TableSpec("categories", ("categoryID",), True),
    TableSpec("products", ("productID",), True),
    TableSpec("customers", ("customerID",), True),
    TableSpec("employees", ("employeeID",), True),
    TableSpec("order_headers", ("orderID",), True, feed=True),
    TableSpec("order_details", tuple(LINE_KEY), False, feed=True),
    TableSpec("employee_territories", ("employeeID", "territoryID"), False),
]
TABLE_SPECS = {t.name: t for t in TABLES}
LOAD_ORDER = [t.name for t in TABLES]

FOREIGN_KEYS: list[ForeignKey] = [
    ForeignKey("territories", "regionID", "sales_regions", "regionID"),
    ForeignKey("products", "supplierID", "suppliers", "supplierID"),
    ForeignKey("products", "categoryID", "categories", "categoryID"),
    ForeignKey("order_headers", "customerID", "customers", "customerID"),
    ForeignKey("order_headers", "employeeID", "employees", "employeeID"),
    ForeignKey("order_headers", "shipVia", "shippers", "shipperID"),
    ForeignKey("order_details", "orderID", "order_headers", "orderID"),
    ForeignKey("order_details", "productID", "products", "productID"),
    ForeignKey("employee_territories", "employeeID", "employees", "employeeID"),
    ForeignKey("employee_territories", "territoryID", "territories", "territoryID"),
]

# Staging table -> warehouse export name.
EXPORTS = {
    "suppliers": "dim_suppliers",
    "categories": "dim_categories",
    "products": "dim_products",
    "employees": "dim_employees",
    "order_headers": "dim_orders",
    "order_details": "fact_order_details",
}

# Mart names as published.
MARTS = ["dm_supplier_monthly_revenue", "dm_top_selling_category", "dm_top_employee_by_revenue"]


def foreign_keys_of(table: str) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.child == table]


def columns(table: str) -> list[str]:
    return [c for c, _ in SCHEMAS[table]]


def ddl(table: str) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[table])


def struct_type(table: str) -> T.StructType:
    return T.StructType.fromDDL(ddl(table))


def spec(table: str) -> TableSpec:
    try:
        return TABLE_SPECS[table]
    except KeyError:
        raise ValueError(f"unknown table {table!r}; known: {', '.join(LOAD_ORDER)}") from None
