"""Job entry points: one function per job, taking ``(spark, source_dir)``.

``source_dir`` holds one parquet dataset per source table.  Jobs that write
a dataset take an optional ``output_root``; without one they write under a
fresh folder inside the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what they read back, so the returned
rows are the rows actually written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightjar import catalog
from nightjar.functions import line_revenue
from nightjar.plans import (
    approximate,
    arrivals,
    baskets,
    customers,
    discovery,
    exports,
    forecast,
    marts,
    orders,
    organization,
    quality,
    sales,
    segments,
    staging,
    text,
)
from nightjar.plans.nightly import NightlyRun
from nightjar.plans.periods import CustomerSummaries
from nightjar.plans.pseudonyms import publish_pseudonymous
from nightjar.plans.quarantine import QuarantineStore
from nightjar.plans.refresh import SupplierMart
from nightjar.plans.staging import StagingStore, load_line_feed, load_order_feed, rejected_batches
from nightjar.session import COMPACT, cut_lineage, scratch_path
from nightjar.streaming import feeds
from nightjar.streaming.completion import CompletedLinesSink
from nightjar.streaming.feeds import run_available
from nightjar.sources.files import read_csv, read_source_csv, write_csv
from nightjar.sources.tables import Tables


def _root(spark: SparkSession, output_root: str | None, purpose: str) -> str:
    return output_root.rstrip("/") if output_root else scratch_path(spark, purpose)


def _schema(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def write_sorted_dataset(df: DataFrame, path: str) -> DataFrame:
    """Write a sorted mart as header CSV (replacing earlier output) and read it back.

    The plan's final ``orderBy`` range-partitions the rows, so the part files
    hold consecutive ranges and the written dataset is in order.
    """
    schema = _schema(df)
    write_csv(df, path)
    back = read_csv(df.sparkSession, path, schema)
    return back


# ---------------------------------------------------------------- marts


def supplier_monthly_revenue(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Revenue of every supplier per month; writes dm_supplier_monthly_revenue."""
    t = Tables(spark, source_dir)
    df = marts.supplier_monthly_revenue(t.order_headers, t.order_details, t.products, t.suppliers)
    path = f"{_root(spark, output_root, 'marts')}/dm_supplier_monthly_revenue"
    return marts.published_order(write_sorted_dataset(df, path), "supplierID")


def top_selling_category(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Top category per month, ties kept; writes dm_top_selling_category."""
    t = Tables(spark, source_dir)
    df = marts.top_selling_category(t.order_headers, t.order_details, t.products, t.categories)
    path = f"{_root(spark, output_root, 'marts')}/dm_top_selling_category"
    return marts.published_order(write_sorted_dataset(df, path), "categoryID")


def top_employee_by_revenue(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Top employee per month, ties kept; writes dm_top_employee_by_revenue."""
    t = Tables(spark, source_dir)
    df = marts.top_employee_by_revenue(t.order_headers, t.order_details, t.employees)
    path = f"{_root(spark, output_root, 'marts')}/dm_top_employee_by_revenue"
    return marts.published_order(write_sorted_dataset(df, path), "employeeID")


def top_supplier_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """First 50 rows of the supplier mart in its published order."""
    t = Tables(spark, source_dir)
    return marts.top_supplier_months(t.order_headers, t.order_details, t.products, t.suppliers)


def monthly_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return marts.monthly_category_revenue(t.order_headers, t.order_details, t.products, t.categories)


def monthly_employee_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return marts.monthly_employee_revenue(t.order_headers, t.order_details, t.employees)


def category_rank_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return marts.category_rank_by_month(t.order_headers, t.order_details, t.products)


# ---------------------------------------------------------------- staging loads


def _load_one(spark: SparkSession, source_dir: str, table: str, output_root: str | None) -> DataFrame:
    """Insert-only load of one source table into a fresh staging store.

    Foreign keys are checked against the source parent tables.
    """
    from nightjar.operators.loading import load_table

    t = Tables(spark, source_dir)
    store = StagingStore(spark, _root(spark, output_root, "staging"))
    parents = {fk.parent: t[fk.parent] for fk in catalog.foreign_keys_of(table)}
    load_table(spark, t[table], table, store.path(table), parents)
    return store.table_or_empty(table)


def load_regions(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    return _load_one(spark, source_dir, "sales_regions", output_root)


def load_territories(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    return _load_one(spark, source_dir, "territories", output_root)


def load_suppliers(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    return _load_one(spark, source_dir, "suppliers", output_root)


def load_shippers(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    return _load_one(spark, source_dir, "shippers", output_root)


def load_categories(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    return _load_one(spark, source_dir, "categories", output_root)


def load_products(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    return _load_one(spark, source_dir, "products", output_root)


def load_customers(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    return _load_one(spark, source_dir, "customers", output_root)


def load_employees(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    return _load_one(spark, source_dir, "employees", output_root)


def load_employee_territories(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    return _load_one(spark, source_dir, "employee_territories", output_root)


def _feed_store(spark: SparkSession, source_dir: str, output_root: str | None, with_lines: bool) -> StagingStore:
    """A fresh store with the order feed(s) loaded; foreign keys checked against the source parents."""
    t = Tables(spark, source_dir)
    store = StagingStore(spark, _root(spark, output_root, "staging"))
    parents = {name: t[name] for name in ("customers", "employees", "shippers", "products")}
    load_order_feed(store, t.order_headers, parents)
    if with_lines:
        load_line_feed(store, t.order_details, parents)
    return store


def load_orders(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Nightly order header loads for every extract date; returns the stored rows."""
    return _feed_store(spark, source_dir, output_root, False).table_or_empty("order_headers")


def load_order_details(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Nightly order line loads (after the header loads); returns the stored lines."""
    return _feed_store(spark, source_dir, output_root, True).table_or_empty("order_details")


def rejected_load_batches(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Extract dates whose header or line batch the nightly load rejects, with the rules.

    The rejected rows are kept under ``_rejected/<table>`` for inspection.
    """
    t = Tables(spark, source_dir)
    store = StagingStore(spark, _root(spark, output_root, "rejected"))
    return rejected_batches(store, t.order_headers, t.order_details, t.customers, t.employees, t.shippers, t.products)


def nightly_staging_load(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """All eleven loads of one night in parent-before-child order; rows per staged table."""
    t = Tables(spark, source_dir)
    store = StagingStore(spark, _root(spark, output_root, "staging"))
    return staging.nightly_staging_load(store, {name: t[name] for name in catalog.LOAD_ORDER})


def load_source_files(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Load all eleven tables from header CSV files (``<source_dir>/<table>.csv``); returns the stored orders.

    Columns are matched by header name and missing-value markers become NULL.  A
    value that does not fit its declared type raises before anything is stored.
    Each file is parsed once.
    """
    store = StagingStore(spark, _root(spark, output_root, "staging"))
    sources = {
        name: cut_lineage(read_source_csv(spark, f"{source_dir.rstrip('/')}/{name}.csv", catalog.struct_type(name)))
        for name in catalog.LOAD_ORDER
    }
    staging.nightly_staging_load(store, sources)
    return store.table_or_empty("order_headers")


# ---------------------------------------------------------------- exports and publish


def _export(spark, source_dir, loader, table, output_root) -> DataFrame:
    root = _root(spark, output_root, "export")
    staged = loader(spark, source_dir, f"{root}/staging")
    return exports.export_table(staged, table, f"{root}/output/{catalog.EXPORTS[table]}")


def export_dim_suppliers(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The staged suppliers, unchanged, as dim_suppliers."""
    return _export(spark, source_dir, load_suppliers, "suppliers", output_root)


def export_dim_categories(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The staged categories, unchanged, as dim_categories."""
    return _export(spark, source_dir, load_categories, "categories", output_root)


def export_dim_products(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The staged products, unchanged, as dim_products."""
    return _export(spark, source_dir, load_products, "products", output_root)


def export_dim_employees(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The staged employees, unchanged, as dim_employees."""
    return _export(spark, source_dir, load_employees, "employees", output_root)


def export_dim_orders(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The staged order headers, unchanged, as dim_orders."""
    return _export(spark, source_dir, load_orders, "order_headers", output_root)


def export_fact_order_details(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The staged order lines, unchanged, as fact_order_details."""
    return _export(spark, source_dir, load_order_details, "order_details", output_root)


def nightly_elt_run(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Whole nightly run (loads, exports, marts, publish); one row per finished step."""
    t = Tables(spark, source_dir)
    run = NightlyRun(spark, _root(spark, output_root, "nightly"))
    return run.run({name: t[name] for name in catalog.LOAD_ORDER})


def publish_datamart(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Publish the six exports and the three marts of the source tables; row count per warehouse table."""
    t = Tables(spark, source_dir)
    run = NightlyRun(spark, _root(spark, output_root, "publish"))
    sources = {name: t[name] for name in catalog.LOAD_ORDER}
    run.run(sources, mart_tables=sources)
    return run.published_counts()


def successive_nightly_runs(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The nightly run once per year of extracts, on one store and warehouse; what each run published."""
    t = Tables(spark, source_dir)
    run = NightlyRun(spark, _root(spark, output_root, "nights"))
    published = run.catch_up({name: t[name] for name in catalog.LOAD_ORDER})
    return published.select(F.year("night").alias("run_year"), "table_name", "row_count", "revenue")


def csv_round_trip(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Employees written as header CSV and read back by name under the declared schema."""
    t = Tables(spark, source_dir)
    path = f"{_root(spark, output_root, 'csv')}/employees"
    write_csv(t.employees, path)
    return read_csv(spark, path, catalog.struct_type("employees"))


# ---------------------------------------------------------------- checks and text


def _sources(spark: SparkSession, source_dir: str, names: list[str]) -> dict[str, DataFrame]:
    t = Tables(spark, source_dir)
    return {n: t[n] for n in names}


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated keys of the nine keyed tables (headers per extract date)."""
    return quality.primary_key_violations(_sources(spark, source_dir, quality.KEYED_TABLES))


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child key values without a parent, for the ten declared relationships."""
    return quality.foreign_key_orphans(_sources(spark, source_dir, catalog.LOAD_ORDER))


def data_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values per column of the eleven source tables."""
    return quality.data_quality_profile(_sources(spark, source_dir, quality.PROFILED_TABLES))


def word_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occurrences of every blank-separated token across all document texts."""
    return text.word_count(Tables(spark, source_dir).documents)


# ---------------------------------------------------------------- sales reports


def order_line_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue of every delivered order line, repeats included."""
    return sales.order_line_revenue(Tables(spark, source_dir).order_details)


def order_revenue_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, net revenue, freight and total per current order."""
    t = Tables(spark, source_dir)
    return sales.order_revenue_totals(t.order_headers, t.order_details)


def monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, lines, customers, revenue and average order value per month."""
    t = Tables(spark, source_dir)
    return sales.monthly_kpis(t.order_headers, t.order_details)


def monthly_running_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per month with the year-to-date running total."""
    t = Tables(spark, source_dir)
    return sales.monthly_running_revenue(t.order_headers, t.order_details)


def category_yearly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category and year with the previous year and growth."""
    t = Tables(spark, source_dir)
    return sales.category_yearly_growth(t.order_headers, t.order_details, t.products)


def revenue_rollup_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by ship country and category with subtotals and grand total."""
    t = Tables(spark, source_dir)
    return sales.revenue_rollup_country_category(t.order_headers, t.order_details, t.products)


def abc_product_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A/B/C class of every product by cumulative revenue share."""
    t = Tables(spark, source_dir)
    return sales.abc_product_classes(t.order_headers, t.order_details, t.products)


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best-selling products per category, ties kept."""
    t = Tables(spark, source_dir)
    return sales.top_products_per_category(t.order_headers, t.order_details, t.products, t.categories)


def supplier_country_yearly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per supplier country and order year."""
    t = Tables(spark, source_dir)
    return sales.supplier_country_yearly_revenue(t.order_headers, t.order_details, t.products, t.suppliers)


def discount_impact_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """List revenue, net revenue and discount given per product."""
    return sales.discount_impact_by_product(Tables(spark, source_dir).order_details)


def price_deviation_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines charged more than 25% off the catalogue price."""
    t = Tables(spark, source_dir)
    return sales.price_deviation_lines(t.order_details, t.products)


def freight_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight against net goods revenue per destination country."""
    t = Tables(spark, source_dir)
    return sales.freight_share_by_country(t.order_headers, t.order_details)


WIDE_FACT_SCHEMA = (
    "orderID bigint, orderDate date, month string, customerID string, customerName string, employeeID bigint, "
    "employeeName string, productID bigint, productName string, categoryID bigint, categoryName string, "
    "supplierID bigint, supplierName string, unitPrice decimal(18,4), quantity int, discount decimal(5,4), "
    "gross_revenue decimal(38,6)"
)


def sales_wide_fact(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Denormalized line-level sales table, written partitioned by month and read back."""
    t = Tables(spark, source_dir)
    df = sales.sales_wide_fact(
        t.order_headers, t.order_details, t.products, t.categories, t.suppliers, t.employees, t.customers
    )
    path = f"{_root(spark, output_root, 'wide')}/sales_wide_fact"
    # Rebalancing by month lets adaptive execution group each month's rows into
    # right-sized tasks (splitting big months), so every month gets a few large
    # files instead of one small file per task.  Revenue follows from the columns moved.
    placed = df.drop("gross_revenue").hint("rebalance", "month").withColumn("gross_revenue", line_revenue())
    placed.write.mode("overwrite").partitionBy("month").parquet(path, **COMPACT)
    back = spark.read.schema(WIDE_FACT_SCHEMA).option("basePath", path).parquet(path)
    return back.select(*[c.split(" ")[0] for c in WIDE_FACT_SCHEMA.split(", ")])


# ---------------------------------------------------------------- customer reports


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers that never placed an order."""
    t = Tables(spark, source_dir)
    return customers.customers_without_orders(t.customers, t.order_headers)


def customer_lifetime_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, first/last order date and lifetime revenue per customer."""
    t = Tables(spark, source_dir)
    return customers.customer_lifetime_revenue(t.customers, t.order_headers, t.order_details)


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores per customer."""
    t = Tables(spark, source_dir)
    return customers.customer_rfm_scores(t.customers, t.order_headers, t.order_details)


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of first-order-month cohorts."""
    return customers.customer_cohort_retention(Tables(spark, source_dir).order_headers)


def repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and largest gap between order dates of repeat customers."""
    return customers.repeat_purchase_interval(Tables(spark, source_dir).order_headers)


def customer_duplicate_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers registered more than once under different codes."""
    return customers.customer_duplicate_candidates(Tables(spark, source_dir).customers)


def ship_country_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders shipped outside the customer's registered country."""
    t = Tables(spark, source_dir)
    return customers.ship_country_mismatch(t.order_headers, t.customers)


# ---------------------------------------------------------------- order reports


def late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders shipped after their required date."""
    return orders.late_shipments(Tables(spark, source_dir).order_headers)


def unshipped_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open orders per employee with their value."""
    t = Tables(spark, source_dir)
    return orders.unshipped_backlog(t.order_headers, t.order_details)


def shipper_monthly_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipping performance per shipper and order month."""
    return orders.shipper_monthly_performance(Tables(spark, source_dir).order_headers)


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header deliveries, new orders and lateness per extract date."""
    return orders.late_arrival_report(Tables(spark, source_dir).order_headers)


def duplicate_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines delivered more than once."""
    return orders.duplicate_line_report(Tables(spark, source_dir).order_details)


def line_quantity_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose quantity a later extract corrected."""
    return orders.line_quantity_corrections(Tables(spark, source_dir).order_details)


def stored_load_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct whole-line load keys of the stored order lines."""
    return orders.stored_load_keys(Tables(spark, source_dir).order_details)


def order_version_history(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Version history of every order, kept as a table extended by extract date and read back."""
    table = staging.OrderHistoryTable(spark, f"{_root(spark, output_root, 'history')}/order_version_history")
    table.extend_pending(Tables(spark, source_dir).order_headers)
    return table.table()


def orders_latest_merge(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Latest version of every order, merged into a table extract date by extract date."""
    merged = staging.LatestOrderTable(spark, f"{_root(spark, output_root, 'latest')}/orders_latest")
    merged.merge_pending(Tables(spark, source_dir).order_headers)
    return merged.table()


# ---------------------------------------------------------------- catalogue, territories, hierarchy


def inventory_value_by_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products, discontinued products and stock value per supplier."""
    t = Tables(spark, source_dir)
    return organization.inventory_value_by_supplier(t.products, t.suppliers)


def reorder_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active products at or below their reorder level."""
    return organization.reorder_alerts(Tables(spark, source_dir).products)


def products_never_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue products on no order line."""
    t = Tables(spark, source_dir)
    return organization.products_never_sold(t.products, t.order_details)


def territory_coverage_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Territories, assigned employees and uncovered territories per region."""
    t = Tables(spark, source_dir)
    return organization.territory_coverage_by_region(t.sales_regions, t.territories, t.employee_territories)


def employee_reporting_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every direct and indirect manager of every employee."""
    return organization.employee_reporting_chain(Tables(spark, source_dir).employees)


def employee_team_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Own and whole-team revenue per employee."""
    t = Tables(spark, source_dir)
    return organization.employee_team_revenue(t.employees, t.order_headers, t.order_details)


# ---------------------------------------------------------------- approximate reports and baskets


def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per month."""
    return approximate.approx_distinct_customers_monthly(Tables(spark, source_dir).order_headers)


def approx_line_revenue_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of line revenue per category."""
    t = Tables(spark, source_dir)
    return approximate.approx_line_revenue_quantiles(t.order_headers, t.order_details, t.products)


def approx_top_products_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products carrying at least 1% of their month's order lines."""
    t = Tables(spark, source_dir)
    return approximate.approx_top_products_monthly(t.order_headers, t.order_details)


def basket_product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together, with support, confidence and lift."""
    t = Tables(spark, source_dir)
    return baskets.basket_product_pairs(t.order_headers, t.order_details)


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of one to three products appearing together in enough orders."""
    t = Tables(spark, source_dir)
    return baskets.frequent_product_sets(t.order_headers, t.order_details)


# ---------------------------------------------------------------- models


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six-month revenue forecast per category (trend plus month-of-year season)."""
    t = Tables(spark, source_dir)
    return forecast.monthly_revenue_forecast(t.order_headers, t.order_details, t.products)


def customer_segments_clustering(spark: SparkSession, source_dir: str) -> DataFrame:
    """K-means segments of customers by recency, frequency and spend."""
    t = Tables(spark, source_dir)
    return segments.customer_segments(t.customers, t.order_headers, t.order_details)


# ---------------------------------------------------------------- streams


def _feed_glob(source_dir: str, table: str) -> str:
    """A glob naming one table's parquet data; the file stream source watches a folder or pattern."""
    return f"{source_dir.rstrip('/')}/{table}[.]parquet"


def _stream_paths(spark: SparkSession, output_root: str | None, purpose: str) -> tuple[str, str]:
    root = _root(spark, output_root, purpose)
    return f"{root}/table", f"{root}/_checkpoint"


def stream_order_lines_ingest(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Stream the line feed into the staging line table with whole-line dedup across extracts."""
    sink_path, checkpoint = _stream_paths(spark, output_root, "stream-lines")
    run_available(feeds.ingest_order_lines(spark, _feed_glob(source_dir, "order_details"), sink_path, checkpoint))
    return feeds.order_lines_sink(spark, sink_path).table(catalog.columns("order_details"))


def stream_first_order_versions(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Stream the header feed keeping the first delivered version of each order."""
    sink_path, checkpoint = _stream_paths(spark, output_root, "stream-first")
    run_available(feeds.stream_first_versions(spark, _feed_glob(source_dir, "order_headers"), sink_path, checkpoint))
    return feeds.first_versions_sink(spark, sink_path).table(catalog.columns("order_headers"))


def stream_daily_extract_revenue(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Streaming tally of lines and net revenue per UTC extract day."""
    sink_path, checkpoint = _stream_paths(spark, output_root, "stream-daily")
    run_available(feeds.stream_daily_revenue(spark, _feed_glob(source_dir, "order_details"), sink_path, checkpoint))
    return feeds.daily_revenue_sink(spark, sink_path).table()


def stream_lines_await_orders(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Stream both order feeds; each line gets its order, which may be delivered up to 30 days after it."""
    sink_path, checkpoint = _stream_paths(spark, output_root, "stream-completed")
    paths = [_feed_glob(source_dir, table) for table in ("order_headers", "order_details")]
    run_available(feeds.complete_order_lines(spark, *paths, sink_path, checkpoint))
    return CompletedLinesSink(spark, sink_path).table()


def nightly_load_audit(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Per feed table and extract date: whether the night's load stored or rejected the batch,
    how many rows it stored or held, and the failed rules."""
    t = Tables(spark, source_dir)
    store = StagingStore(spark, _root(spark, output_root, "staging"))
    staging.nightly_staging_load(store, {name: t[name] for name in catalog.LOAD_ORDER})
    return store.load_audit()


def staging_reload_idempotence(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Rows of every staging table after loading the same night once and twice into one store.

    Insert-only loads keyed on each table's load key make the second load a
    no-op, so both counts must be equal for every table.
    """
    t = Tables(spark, source_dir)
    store = StagingStore(spark, _root(spark, output_root, "staging"))
    sources = {name: t[name] for name in catalog.LOAD_ORDER}
    first = staging.nightly_staging_load(store, sources).withColumnRenamed("stored_rows", "rows_after_first")
    first = cut_lineage(first)
    second = staging.nightly_staging_load(store, sources).withColumnRenamed("stored_rows", "rows_after_second")
    return first.join(second, "table_name").select("table_name", "rows_after_first", "rows_after_second")


def publish_schema_report(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Column names and types of the nine warehouse tables after a publish.

    The publish passes the declared schemas, so ids stay integers, money stays
    decimal and text keys stay text instead of being re-guessed from CSV.
    """
    t = Tables(spark, source_dir)
    run = NightlyRun(spark, _root(spark, output_root, "publish"))
    run.run({name: t[name] for name in catalog.LOAD_ORDER})
    rows = []
    for name in [*catalog.EXPORTS.values(), *catalog.MARTS]:
        for position, field in enumerate(spark.table(f"datamart.`{name}`").schema.fields, start=1):
            rows.append((name, position, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


# ---------------------------------------------------------------- arrivals


def order_feed_quarantine_load(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Both order feeds loaded row by row: faulty rows set aside, early lines stored with their order."""
    t = Tables(spark, source_dir)
    store = QuarantineStore(spark, _root(spark, output_root, "quarantine"))
    store.load(t.order_headers, t.order_details, t.customers, t.employees, t.shippers, t.products)
    return store.lines()


def monthly_revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per order month and month in which it became known, with the total so far."""
    t = Tables(spark, source_dir)
    return arrivals.monthly_revenue_restatements(t.order_headers, t.order_details)


def late_line_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that arrive after their order's first delivery, per extract date and lag."""
    t = Tables(spark, source_dir)
    return arrivals.late_line_arrivals(t.order_headers, t.order_details)


def supplier_mart_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line accounted for: counted in the supplier mart, or why not."""
    t = Tables(spark, source_dir)
    return arrivals.supplier_mart_reconciliation(t.order_headers, t.order_details, t.products, t.suppliers)


def lines_with_order_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every delivered line with its order as it stood when the line arrived."""
    t = Tables(spark, source_dir)
    return arrivals.lines_with_order_version(t.order_headers, t.order_details)


def supplier_mart_refresh(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """The supplier revenue mart brought forward through all new extract dates; what changed on each."""
    t = Tables(spark, source_dir)
    mart = SupplierMart(spark, _root(spark, output_root, "supplier-mart"))
    mart.refresh(t.order_headers, t.order_details, t.products, t.suppliers)
    return mart.changes()


# ---------------------------------------------------------------- discovery, comparison, release


def candidate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every smallest set of columns that tells the rows of a source table apart."""
    t = Tables(spark, source_dir)
    return discovery.candidate_keys({name: t[name] for name in catalog.LOAD_ORDER})


def foreign_key_discovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns whose values nearly all occur in a table's primary key, declared as references or not."""
    t = Tables(spark, source_dir)
    return discovery.foreign_key_discovery({name: t[name] for name in catalog.LOAD_ORDER})


def staging_snapshot_diff(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Orders that staging lacks, or holds as they were before a later delivery, and what changed."""
    root = _root(spark, output_root, "snapshot-diff")
    staged = load_orders(spark, source_dir, f"{root}/staging")
    return quality.snapshot_diff(staged, orders_latest_merge(spark, source_dir, f"{root}/source"))


def customers_in_any_period(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Approximate distinct ordering customers of every period of whole months, from daily summaries."""
    summaries = CustomerSummaries(spark, _root(spark, output_root, "customer-summaries"))
    summaries.add(Tables(spark, source_dir).order_headers)
    return summaries.periods()


def pseudonymous_datamart(spark: SparkSession, source_dir: str, secret: bytes, output_root: str | None = None) -> DataFrame:
    """The six exports published without personal data, people under pseudonyms; returns the published orders."""
    root = _root(spark, output_root, "pseudonymous")
    store = _feed_store(spark, source_dir, f"{root}/staging", True)
    staged = {
        name: store.table_or_empty(name) if catalog.spec(name).feed else _load_one(spark, source_dir, name, store.root)
        for name in catalog.EXPORTS
    }
    return publish_pseudonymous(spark, staged, secret, root)
