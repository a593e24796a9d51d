"""Insert-only loads: key rules, foreign keys, idempotent reruns."""

import tempfile

import pytest
from pyspark.sql import functions as F

from nightjar.operators import feeds
from nightjar.operators.feeds import plan_header_feed, plan_line_feed
from nightjar.operators.loading import LoadRejected, load_table, read_store
from nightjar.operators.versions import expand_copies
from nightjar.plans.staging import StagingStore

from helpers import dec, make, ts


def fresh_store() -> str:
    return tempfile.mkdtemp(prefix="nightjar-store-") + "/table"


def stored(spark, path):
    df = read_store(spark, path)
    return [] if df is None else sorted((tuple(r) for r in df.collect()), key=repr)


def test_missing_target_then_rerun_appends_nothing(spark):
    path = fresh_store()
    batch = make(spark, "shippers", [{"shipperID": 1, "companyName": "A"}, {"shipperID": 2, "companyName": "B"}])
    assert load_table(spark, batch, "shippers", path) == 2
    assert load_table(spark, batch, "shippers", path) == 0
    changed = make(spark, "shippers", [{"shipperID": 1, "companyName": "changed"}])
    assert load_table(spark, changed, "shippers", path) == 0
    assert stored(spark, path) == [(1, "A", None), (2, "B", None)]


@pytest.mark.parametrize("rows", [
    [{"shipperID": 1}, {"shipperID": 1}],
    [{"shipperID": None}],
])
def test_repeated_or_null_key_rejects_whole_batch(spark, rows):
    path = fresh_store()
    batch = make(spark, "shippers", rows + [{"shipperID": 7}])
    with pytest.raises(LoadRejected):
        load_table(spark, batch, "shippers", path)
    assert stored(spark, path) == []


def test_foreign_keys(spark):
    regions = make(spark, "sales_regions", [{"regionID": 1}])
    good = make(spark, "territories", [{"territoryID": "01581", "regionID": 1}, {"territoryID": "1581", "regionID": None}])
    path = fresh_store()
    assert load_table(spark, good, "territories", path, {"sales_regions": regions}) == 2
    assert sorted(r[0] for r in stored(spark, path)) == ["01581", "1581"]
    bad = make(spark, "territories", [{"territoryID": "00007", "regionID": 9}])
    with pytest.raises(LoadRejected):
        load_table(spark, bad, "territories", fresh_store(), {"sales_regions": regions})


def test_pairs_without_key_keep_repeats_and_match_nulls(spark):
    emps = make(spark, "employees", [{"employeeID": 1}])
    terr = make(spark, "territories", [{"territoryID": "00001"}])
    parents = {"employees": emps, "territories": terr}
    batch = make(spark, "employee_territories", [
        {"employeeID": 1, "territoryID": "00001"},
        {"employeeID": 1, "territoryID": "00001"},
        {"employeeID": None, "territoryID": "00001"},
    ])
    path = fresh_store()
    assert load_table(spark, batch, "employee_territories", path, parents) == 3
    assert load_table(spark, batch, "employee_territories", path, parents) == 0


def test_unknown_table_raises_value_error(spark):
    with pytest.raises(ValueError):
        load_table(spark, make(spark, "shippers", []), "no_such_table", fresh_store())


def test_header_feed_rejects_batches_and_retries_later(spark):
    customers = make(spark, "customers", [{"customerID": "QZWXV"}])
    employees = make(spark, "employees", [{"employeeID": 1}])
    shippers = make(spark, "shippers", [{"shipperID": 1}])
    day1, day2, day3 = ts("2021-01-01T05:00:00"), ts("2021-01-02T05:00:00"), ts("2021-01-03T05:00:00")
    feed = make(spark, "order_headers", [
        # day 1: order 1 twice (identical) -> batch rejected
        {"orderID": 1, "customerID": "QZWXV", "extracted_at": day1},
        {"orderID": 1, "customerID": "QZWXV", "extracted_at": day1},
        {"orderID": 2, "customerID": "QZWXV", "extracted_at": day1},
        # day 2: order 1 again, once -> stored now; order 3 names an unknown customer in lower case
        {"orderID": 1, "customerID": "QZWXV", "shipVia": 1, "extracted_at": day2},
        # day 3: order 2 with a NULL customer is fine; order 1 is already stored and dropped
        {"orderID": 2, "customerID": None, "extracted_at": day3},
        {"orderID": 1, "customerID": "alfki", "extracted_at": day3},
        {"orderID": 3, "customerID": "QZWXV", "employeeID": 1, "shipVia": 7, "extracted_at": ts("2021-01-04T05:00:00")},
    ])
    plan = plan_header_feed(feed, customers, employees, shippers)
    got = sorted((r.orderID, r.extracted_at.day) for r in plan.stored.collect())
    assert got == [(1, 2), (2, 3)]
    report = {(r.extract_date.day, tuple(r.reasons), r.rows) for r in plan.report.collect()}
    assert report == {(1, ("repeated_key",), 3), (4, ("unknown_shipper",), 1)}


def test_line_feed_rules(spark):
    products = make(spark, "products", [{"productID": 5}])
    day1, day2 = ts("2021-01-01T05:00:00"), ts("2021-01-02T05:00:00")
    stored_on = spark.createDataFrame([(1, ts("2021-01-01T00:00:00").date())], "orderID bigint, stored_on date")
    def line(q, disc, at, o=1, p=5):
        return dict(orderID=o, productID=p, unitPrice=dec("2"), quantity=q,
                    discount=None if disc is None else dec(disc), extracted_at=at)

    feed = make(spark, "order_details", [
        line(3, None, day1), line(3, None, day1),  # identical new lines: both stored
        line(3, None, day2),                       # repeat of a stored line: dropped
        line(4, None, day2),                       # corrected quantity: a new line
        line(1, "0.1", day2, o=None),              # NULL order id is accepted
    ])
    plan = plan_line_feed(feed, stored_on, products)
    got = sorted((r.quantity, r.extracted_at.day) for r in expand_copies(plan.stored).collect())
    assert got == [(1, 2), (3, 1), (3, 1), (4, 2)]
    # Loading the same lines again against what is stored stores nothing (NULLs match).
    again = plan_line_feed(feed, stored_on, products, stored_lines=expand_copies(plan.stored))
    assert again.stored.count() == 0
    bad = make(spark, "order_details", [line(1, None, day1, o=2), line(1, None, day2, p=6)])
    rejected = {(r.extract_date.day, tuple(r.reasons)) for r in plan_line_feed(bad, stored_on, products).report.collect()}
    assert rejected == {(1, ("unknown_order",)), (2, ("unknown_product",))}


def test_rejected_rows_of_a_date_are_written_together(spark, tmp_path):
    rows = make(spark, "order_details", [{"orderID": n, "extracted_at": ts(f"2021-01-0{n % 3 + 1}T05:00:00")} for n in range(60)])
    rows = rows.withColumn("extract_date", F.to_date("extracted_at")).repartition(8)
    StagingStore(spark, str(tmp_path)).keep_rejected("order_details", rows)
    folders = list((tmp_path / "_rejected" / "order_details").glob("extract_date=*"))
    assert len(folders) == 3
    assert all(len(list(folder.glob("part-*"))) == 1 for folder in folders)


def test_lines_of_earlier_runs_are_dropped_before_their_batch_is_judged(spark):
    products = make(spark, "products", [{"productID": 5}])
    stored_on = spark.createDataFrame([(1, ts("2021-01-03T00:00:00").date())], "orderID bigint, stored_on date")
    old, new = ({"orderID": 1, "productID": 5, "quantity": q} for q in (1, 2))
    stored = make(spark, "order_details", [old | {"extracted_at": ts("2021-01-03T05:00:00")}])
    feed = make(spark, "order_details", [
        old | {"extracted_at": ts("2021-01-01T05:00:00")},  # stored by an earlier run: too early, but no fault
        old | {"extracted_at": ts("2021-01-02T05:00:00")},
        new | {"extracted_at": ts("2021-01-02T05:00:00")},  # before its order
        new | {"extracted_at": ts("2021-01-04T05:00:00")},
        new | {"extracted_at": ts("2021-01-04T06:00:00")},
        new | {"extracted_at": ts("2021-01-05T06:00:00")},
    ])
    plan = plan_line_feed(feed, stored_on, products, stored_lines=stored)
    assert sorted((r.quantity, r.extracted_at.day) for r in expand_copies(plan.stored).collect()) == [(2, 4), (2, 4)]
    assert [(r.extract_date.day, r.rows, r.reasons) for r in plan.report.collect()] == [(2, 1, ["unknown_order"])]
    assert [(r.quantity, r.extracted_at.day) for r in plan.rejected_rows.collect()] == [(2, 2)]
    assert [(r.extract_date.day, r.rows) for r in plan.stored_counts.collect()] == [(4, 2)]


def test_a_load_moves_only_stored_rows_that_may_come_again(spark, monkeypatch):
    day = ts("2021-01-03T05:00:00")
    written, compared = [], []

    def counted(df, cut=feeds.cut_lineage):
        kept = cut(df)
        written.append(kept.count())
        return kept

    def watched(rows, stored, find=feeds._repeated_lines):
        compared.append(stored.count())
        return find(rows, stored)

    monkeypatch.setattr(feeds, "cut_lineage", counted)
    monkeypatch.setattr(feeds, "_repeated_lines", watched)
    stored = make(spark, "order_details", [{"orderID": n, "productID": 5, "quantity": 1, "extracted_at": day} for n in range(2000)])
    headers = make(spark, "order_headers", [{"orderID": n, "extracted_at": day} for n in (7, 5000)])
    parents = [make(spark, name, []) for name in ("customers", "employees", "shippers")]
    plan = feeds.plan_header_feed(headers, *parents, stored_ids=stored.select("orderID"))
    assert [r.orderID for r in plan.stored.collect()] == [5000]
    assert max(written) < 500

    stored_on = stored.select("orderID", F.to_date("extracted_at").alias("stored_on"))
    lines = make(spark, "order_details", [{"orderID": 7, "productID": 5, "quantity": q, "extracted_at": day} for q in (1, 2)])
    plan = plan_line_feed(lines, stored_on, make(spark, "products", [{"productID": 5}]), stored_lines=stored)
    assert [r.quantity for r in plan.stored.collect()] == [2]
    assert 1 <= compared[0] < 500
