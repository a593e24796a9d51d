"""Jobs without reference SQL, checked against brute force or exact round trips."""

import unicodedata
from collections import Counter, defaultdict

import pandas as pd
import pytest

from nightjar import jobs

from conftest import sf_dir


def _fold(text):
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_customers_match_python_folding(spark, folder):
    src = sf_dir(folder)
    customers = pd.read_parquet(f"{src}/customers.parquet")
    groups = defaultdict(list)
    for cid, name in zip(customers.customerID, customers.companyName):
        if name is not None:
            groups[_fold(name)].append(cid)
    want = sorted((cid, key, len(ids)) for key, ids in groups.items() if len(ids) >= 2 for cid in ids)
    got = sorted((r.customerID, r.normalized_name, r.group_size) for r in jobs.customer_duplicate_candidates(spark, src).collect())
    assert got == want


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_order_exports_equal_the_staged_rows(spark):
    src = sf_dir("sf0.001")
    assert _multiset(jobs.export_dim_orders(spark, src)) == _multiset(jobs.load_orders(spark, src))
    assert _multiset(jobs.export_fact_order_details(spark, src)) == _multiset(jobs.load_order_details(spark, src))


def test_publish_counts_equal_the_published_sources(spark):
    src = sf_dir("sf0.001")
    counts = {r.table_name: r.row_count for r in jobs.publish_datamart(spark, src).collect()}
    assert counts["dim_orders"] == jobs.load_orders(spark, src).count()
    assert counts["dim_products"] == spark.read.parquet(f"{src}/products.parquet").count()
    assert counts["dm_top_selling_category"] == jobs.top_selling_category(spark, src).count()
    assert len(counts) == 9


def test_second_staging_load_stores_nothing(spark):
    rows = jobs.staging_reload_idempotence(spark, sf_dir("sf0.001")).collect()
    assert len(rows) == 11
    assert all(r.rows_after_first == r.rows_after_second for r in rows)
    assert any(r.rows_after_first > 0 for r in rows)


def test_written_mart_files_are_in_published_order(spark, tmp_path):
    import csv
    from decimal import Decimal

    root = str(tmp_path / "out")
    jobs.supplier_monthly_revenue(spark, sf_dir("sf0.01"), output_root=root)
    folder = tmp_path / "out" / "dm_supplier_monthly_revenue"
    rows = []
    for part in sorted(folder.glob("part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            rows.extend(csv.DictReader(fh))
    assert len(rows) > 0

    def key(r):
        total = Decimal(r["total_gross_revenue"]) if r["total_gross_revenue"] else None
        return (r["month"] != "", r["month"], total is None, -(total or 0), int(r["supplierID"]))

    assert [key(r) for r in rows] == sorted(key(r) for r in rows)


def test_latest_order_table_merges_night_by_night(spark, tmp_path):
    from nightjar.operators.versions import latest_versions
    from nightjar.plans.staging import LatestOrderTable
    from nightjar.sources.tables import read_table

    heads = read_table(spark, sf_dir("sf0.001"), "order_headers")
    table = LatestOrderTable(spark, str(tmp_path / "latest"), range_size=50)
    cut = "2022-01-01"
    assert table.merge_pending(heads.where(f"extracted_at < '{cut}'")) > 0
    assert table.merge_pending(heads) > 0
    assert table.merge_pending(heads) == 0
    got = Counter(tuple(r) for r in table.table().collect())
    assert got == Counter(tuple(r) for r in latest_versions(heads).collect())


def test_order_history_extends_night_by_night(spark, tmp_path):
    from nightjar.plans.orders import order_version_history
    from nightjar.plans.staging import OrderHistoryTable
    from nightjar.sources.tables import read_table

    heads = read_table(spark, sf_dir("odd"), "order_headers")
    table = OrderHistoryTable(spark, str(tmp_path / "history"), range_size=50)
    # Deliveries arrive out of order: a late slice first, then everything.
    assert table.extend_pending(heads.where("extracted_at >= '2023-01-01'")) > 0
    assert table.extend_pending(heads) > 0
    assert table.extend_pending(heads) == 0
    got = Counter(tuple(r) for r in table.table().select(*order_version_history(heads).columns).collect())
    assert got == Counter(tuple(r) for r in order_version_history(heads).collect())


def test_late_delivery_gives_the_history_of_a_rebuild(spark, tmp_path):
    from nightjar.plans.staging import OrderHistoryTable

    from helpers import make, ts

    def delivered(day, city):
        return {"orderID": 7, "shipCity": city, "extracted_at": ts(f"2021-03-0{day}T01:00:00")}

    table = OrderHistoryTable(spark, str(tmp_path / "history"))
    table.extend_pending(make(spark, "order_headers", [delivered(1, "Elmfold"), delivered(3, "Elmfold")]))
    table.extend_pending(make(spark, "order_headers", [delivered(2, "Tarn")]))
    versions = table.table().orderBy("valid_from").collect()
    assert [(v.shipCity, v.is_current) for v in versions] == [("Elmfold", False), ("Tarn", False), ("Elmfold", True)]


def test_frequent_sets_equal_brute_force(spark):
    import random
    from itertools import combinations

    from nightjar.operators.itemsets import frequent_sets

    draw = random.Random(5)
    baskets = [{min(draw.randrange(1, 12), draw.randrange(1, 12)) for _ in range(draw.randrange(1, 7))} for _ in range(80)]
    counts = Counter(s for b in baskets for n in (1, 2, 3) for s in combinations(sorted(b), n))
    items = spark.createDataFrame([(i, p) for i, b in enumerate(baskets) for p in b], "orderID long, productID long")
    got = {tuple(r["items"]): r.support for r in frequent_sets(items, 4, 3).collect()}
    assert got == {s: n for s, n in counts.items() if n >= 4}
    assert any(len(s) == 3 for s in got)
