"""Row-by-row feed loads: equal to a plain loop over the dates, in one load or several, also after a stop."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from nightjar.catalog import LINE_KEY
from nightjar.plans.quarantine import QuarantineStore
from nightjar.sources.tables import Tables

from conftest import sf_dir
from helpers import d, dec, make, ts


def _plain_loads(src):
    """Load both feeds date after date; (line values, stored on) of the stored lines."""
    tables = {n: pd.read_parquet(f"{src}/{n}.parquet") for n in ("order_headers", "order_details", "customers", "employees", "shippers", "products")}
    parents = {c: set(tables[t].iloc[:, 0]) for c, t in (("customerID", "customers"), ("employeeID", "employees"), ("shipVia", "shippers"))}
    products = set(tables["products"].productID)
    days = {}
    for name in ("order_headers", "order_details"):
        for row in tables[name].sort_values("extracted_at").to_dict("records"):
            days.setdefault(row["extracted_at"].date(), {}).setdefault(name, []).append(row)
    orders, seen, waiting, stored = set(), set(), [], []
    for day, batch in sorted(days.items()):
        for row in batch.get("order_headers", []):
            if all(pd.isna(row[c]) or row[c] in known for c, known in parents.items()):
                orders.add(row["orderID"])
        lines = [tuple(None if pd.isna(row[c]) else row[c] for c in LINE_KEY) for row in batch.get("order_details", [])]
        new = [line for line in lines if line not in seen]
        seen.update(lines)
        ready = [line for line in waiting + new if line[0] is None or line[0] in orders]
        waiting = [line for line in waiting + new if not (line[0] is None or line[0] in orders)]
        stored += [(line, day) for line in ready if line[1] is None or line[1] in products]
    return sorted(stored, key=repr)


def _load(store, t, until=None):
    early = F.col("extracted_at") < F.lit(until or "2100-01-01").cast("timestamp")
    store.load(t.order_headers.where(early), t.order_details.where(early), t.customers, t.employees, t.shippers, t.products)


def _stored(store):
    return sorted(((tuple(r)[:5], r.stored_on) for r in store.lines().collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loads_equal_a_loop_over_the_dates(spark, tmp_path, folder):
    t = Tables(spark, sf_dir(folder))
    expected = _plain_loads(sf_dir(folder))
    store = QuarantineStore(spark, str(tmp_path))
    for until in ("2021-06-01", "2023-03-03", None):
        _load(store, t, until)
    found = _stored(store)
    assert len(found) == len(expected) and found == expected
    _load(store, t)  # every date is loaded already
    assert store._log().agg(F.max("number")).first()[0] == 3 and _stored(store) == found


def test_a_waiting_line_is_released_and_a_stop_loses_nothing(spark, tmp_path, monkeypatch):
    headers = make(spark, "order_headers", [
        {"orderID": 1, "customerID": "nobody", "extracted_at": ts("2024-01-01T03:00")},
        {"orderID": 1, "customerID": "AAAAAA", "extracted_at": ts("2024-01-03T03:00")},
    ])
    line = {"unitPrice": dec("2"), "quantity": 1, "productID": 1, "extracted_at": ts("2024-01-01T03:00")}
    details = make(spark, "order_details", [{**line, "orderID": 1}, {**line, "orderID": 1}, {**line, "orderID": 9}, {**line, "productID": 7}, line])
    none = {name: make(spark, name, []) for name in ("employees", "shippers")}
    others = make(spark, "customers", [{"customerID": "AAAAAA"}]), *none.values(), make(spark, "products", [{"productID": 1}])
    store = QuarantineStore(spark, str(tmp_path))

    first = headers.where("extracted_at < '2024-01-02'")
    with monkeypatch.context() as patched:
        patched.setattr(QuarantineStore, "_commit", lambda *_: (_ for _ in ()).throw(OSError("made-up stop for the test")))
        with pytest.raises(OSError):
            store.load(first, details, *others)
    assert store.lines().count() == 0
    store.load(first, details, *others)
    assert [r.orderID for r in store.lines().collect()] == [None]
    waiting = {r.orderID: r.copies for r in store.rows("order_details", "waiting").collect()}
    assert waiting == {1: 2, 9: 1}
    assert [r.reasons for r in store.rows("order_headers", "faulty").collect()] == [["unknown_customer"]]
    assert [r.reasons for r in store.rows("order_details", "faulty").collect()] == [["unknown_product"]]

    store.load(headers, details, *others)
    assert sorted((r.orderID or 0, r.stored_on) for r in store.lines().collect()) == [
        (0, d("2024-01-01")), (1, d("2024-01-03")), (1, d("2024-01-03"))
    ]
    assert [r.orderID for r in store.rows("order_details", "waiting").collect()] == [9]
