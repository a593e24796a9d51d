"""Physical plans: pruned scans, pushed filters, top-k windows, no Python rows, no products."""

import pytest

from nightjar.operators.versions import first_delivered_lines, first_versions, order_lines
from nightjar.plans import sales
from nightjar.sources.tables import Tables

from conftest import sf_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, sf_dir("sf0.01"))


@pytest.mark.parametrize("build", [
    lambda t: sales.monthly_kpis(t.order_headers, t.order_details),
    lambda t: sales.sales_wide_fact(t.order_headers, t.order_details, t.products, t.categories, t.suppliers, t.employees, t.customers),
])
def test_no_python_evaluation_or_cartesian_product(tables, build):
    text = plan_text(build(tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_null_safe_key_matching_is_an_equi_join(spark, tables):
    from pyspark.sql import functions as F

    from nightjar.operators.feeds import plan_line_feed
    from nightjar.operators.loading import drop_stored

    stored_on = tables.order_headers.select("orderID", F.to_date("extracted_at").alias("stored_on"))
    plan = plan_line_feed(tables.order_details, stored_on, tables.products, stored_lines=tables.order_details)
    pairs = drop_stored(tables.employee_territories, tables.employee_territories, ["employeeID", "territoryID"])
    for df in (plan.stored, pairs):
        text = plan_text(df)
        assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_order_join_reuses_the_partitioning_of_the_lines(spark, tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = first_delivered_lines(tables.order_details, of_orders=True)
        text = plan_text(order_lines(first_versions(tables.order_headers), lines, ["orderDate"]))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in text
    # Lines: one exchange to collapse copies, one by order.  Headers: one by order.
    assert text.count("Exchange hashpartitioning") == 3


def test_loading_orders_moves_whole_rows_once_and_never_sorts_them(spark, tables):
    from nightjar.operators.feeds import plan_header_feed

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_header_feed(tables.order_headers, tables.customers, tables.employees, tables.shippers)
        text = plan_text(plan.stored)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "ShuffledHashJoin" in text and "Sort" not in text
    assert text.count("Exchange hashpartitioning") == 2  # the rows, and the deliveries to drop


def test_loading_lines_leaves_them_where_they_are_read(tables):
    from pyspark.sql import functions as F

    from nightjar.operators.feeds import plan_line_feed

    stored_on = tables.order_headers.groupBy("orderID").agg(F.min(F.to_date("extracted_at")).alias("stored_on"))
    plan = plan_line_feed(tables.order_details, stored_on, tables.products)
    for rows in (plan.stored, plan.rejected_rows):
        assert "Exchange hashpartitioning" not in plan_text(rows)
