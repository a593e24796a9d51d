"""Loads that stop halfway and runs over several nights, on rows made up for the tests."""

import tempfile

import pytest
from nightjar.plans.staging import StagingStore, load_line_feed, load_order_feed
from helpers import dec, make, ts


def _order(order_id, extracted, customer="AAAAAA"):
    return {"orderID": order_id, "customerID": customer, "extracted_at": ts(extracted)}


def _line(order_id, extracted, product=1):
    return {"orderID": order_id, "productID": product, "unitPrice": dec("2"), "quantity": 1, "extracted_at": ts(extracted)}


@pytest.fixture(scope="module")
def feeds(spark):
    """Order 2 first comes in a rejected batch, then again in one of which the rest is stored already."""
    headers = [
        _order(1, "2024-01-01T03:00"),
        _order(2, "2024-01-02T03:00"),
        _order(3, "2024-01-02T03:00", "nobody"),
        _order(1, "2024-01-03T03:00"),
        _order(4, "2024-01-04T03:00"),
    ]
    lines = [
        _line(1, "2024-01-01T03:00"),
        _line(1, "2024-01-01T03:00"),
        _line(4, "2024-01-02T03:00"),
        _line(1, "2024-01-02T03:00", None),
        _line(1, "2024-01-03T03:00"),
        _line(4, "2024-01-04T03:00"),
    ]
    parents = {
        "customers": make(spark, "customers", [{"customerID": "AAAAAA"}]),
        "employees": make(spark, "employees", []),
        "shippers": make(spark, "shippers", []),
        "products": make(spark, "products", [{"productID": 1}]),
    }
    return make(spark, "order_headers", headers), make(spark, "order_details", lines), parents


def _load(store, feeds):
    headers, lines, parents = feeds
    load_order_feed(store, headers, parents)
    load_line_feed(store, lines, parents)


def _contents(spark, store):
    found = {}
    for table in ("order_headers", "order_details"):
        found[table] = sorted(map(repr, store.table(table).collect()))
        found[f"{table} log"] = sorted(map(repr, store.log(table).drop("load_id").collect()))
        found[f"{table} rejected"] = sorted(map(repr, spark.read.parquet(f"{store.root}/_rejected/{table}").collect()))
    return found


@pytest.fixture(scope="module")
def clean_run(spark, feeds):
    store = StagingStore(spark, tempfile.mkdtemp(prefix="nightjar-clean-"))
    _load(store, feeds)
    assert [r.orderID for r in store.table("order_headers").orderBy("orderID").collect()] == [1, 4]
    assert store.log("order_headers").count() == store.log("order_details").count() == 4
    return _contents(spark, store)


@pytest.mark.parametrize("table", ["order_headers", "order_details"])
@pytest.mark.parametrize("stopped_before", ["keep_rejected", "append_log"])
def test_a_stopped_load_restarts_into_the_same_store(spark, feeds, clean_run, monkeypatch, table, stopped_before):
    store = StagingStore(spark, tempfile.mkdtemp(prefix="nightjar-stopped-"))
    original = getattr(StagingStore, stopped_before)

    def stop(self, name, rows):
        if name == table:
            raise OSError("made-up stop for the test")
        return original(self, name, rows)

    with monkeypatch.context() as patched:
        patched.setattr(StagingStore, stopped_before, stop)
        with pytest.raises(OSError):
            _load(store, feeds)
    _load(store, feeds)
    assert _contents(spark, store) == clean_run
    _load(store, feeds)
    assert _contents(spark, store) == clean_run
