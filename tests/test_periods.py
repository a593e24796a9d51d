"""Stored customer summaries answer every period within their error, however the extracts were split."""

import pytest
from pyspark.sql import functions as F

from nightjar.plans.periods import CustomerSummaries
from nightjar.sources.tables import Tables

from conftest import assert_same_rows, sf_dir
from helpers import d, make, ts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_period_is_close_to_the_exact_count(spark, tmp_path, folder):
    headers = Tables(spark, sf_dir(folder)).order_headers
    summaries = CustomerSummaries(spark, f"{tmp_path}/steps")
    for until in ("2021-06-01", "2021-06-01", "2024-01-01", "2100-01-01"):
        summaries.add(headers.where(F.col("extracted_at") < F.lit(until).cast("timestamp")))
    first = {}
    for r in headers.orderBy("extracted_at").select("orderID", "customerID", "orderDate").collect():
        first.setdefault(r.orderID, r)
    by_month = {}
    for r in first.values():
        if r.orderDate:
            by_month.setdefault(f"{r.orderDate:%Y-%m}-01", set()).add(r.customerID)
    months = sorted(by_month)
    found = {(r.first_month, r.last_month): r.approx_customers for r in summaries.periods().collect()}
    assert len(found) == len(months) * (len(months) + 1) // 2
    for i, start in enumerate(months):
        seen = set()
        for end in months[i:]:
            seen |= by_month[end] - {None}
            assert abs(found[start, end] - len(seen)) <= 0.05 * len(seen), (start, end)


def test_redelivered_orders_and_missing_customers(spark, tmp_path):
    rows = [
        {"orderID": 1, "customerID": "AAAAAA", "orderDate": d("2021-01-05"), "extracted_at": ts("2021-01-06")},
        {"orderID": 1, "customerID": "BBBBBB", "orderDate": d("2021-02-05"), "extracted_at": ts("2021-02-06")},
        {"orderID": 2, "customerID": None, "orderDate": d("2021-03-05"), "extracted_at": ts("2021-03-06")},
        {"orderID": 3, "customerID": "CCCCCC", "orderDate": None, "extracted_at": ts("2021-03-06")},
    ]
    summaries = CustomerSummaries(spark, str(tmp_path))
    assert summaries.periods().collect() == []
    for n in (1, 4):
        summaries.add(make(spark, "order_headers", rows[:n]))
    found = [(r.first_month, r.last_month, round(r.approx_customers)) for r in summaries.periods().collect()]
    assert_same_rows(found, [("2021-01-01", "2021-01-01", 1), ("2021-01-01", "2021-03-01", 1), ("2021-03-01", "2021-03-01", 0)])
