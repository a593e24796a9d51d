"""Feed loads computed at once equal the batch-by-batch load, date after date."""

from datetime import timezone

import pandas as pd
import pytest

from nightjar import jobs
from nightjar.catalog import LINE_KEY

from conftest import sf_dir


def _utc_day(ts):
    return pd.Timestamp(ts).tz_convert(timezone.utc).date() if pd.Timestamp(ts).tzinfo else pd.Timestamp(ts).date()


def _key(values):
    return tuple(None if pd.isna(v) else v for v in values)


def sequential_loads(src: str):
    """Plain per-date loop over the feeds, as a nightly scheduler would run it."""
    heads = pd.read_parquet(f"{src}/order_headers.parquet")
    lines = pd.read_parquet(f"{src}/order_details.parquet")
    customers = set(pd.read_parquet(f"{src}/customers.parquet").customerID.dropna())
    employees = set(pd.read_parquet(f"{src}/employees.parquet").employeeID.dropna())
    shippers = set(pd.read_parquet(f"{src}/shippers.parquet").shipperID.dropna())
    products = set(pd.read_parquet(f"{src}/products.parquet").productID.dropna())
    heads["d"] = heads.extracted_at.map(_utc_day)
    lines["d"] = lines.extracted_at.map(_utc_day)

    stored_orders, order_rows, rejected = {}, [], set()
    for d, batch in heads.groupby("d", sort=True):
        rest = batch[~batch.orderID.isin(stored_orders.keys())]
        bad = (
            rest.orderID.isna().any()
            or rest.orderID.dropna().duplicated().any()
            or any(c not in customers for c in rest.customerID.dropna())
            or any(e not in employees for e in rest.employeeID.dropna())
            or any(s not in shippers for s in rest.shipVia.dropna())
        )
        if bad:
            rejected.add(("order_headers", d))
            continue
        for _, r in rest.iterrows():
            stored_orders[r.orderID] = d
            order_rows.append(r)

    stored_keys, line_rows = set(), []
    for d, batch in lines.groupby("d", sort=True):
        keys = [_key(v) for v in batch[LINE_KEY].itertuples(index=False)]
        rest = [(k, r) for k, (_, r) in zip(keys, batch.iterrows()) if k not in stored_keys]
        bad = any(
            (k[0] is not None and (k[0] not in stored_orders or stored_orders[k[0]] > d))
            or (k[1] is not None and k[1] not in products)
            for k, _ in rest
        )
        if bad:
            rejected.add(("order_details", d))
            continue
        for k, r in rest:
            line_rows.append(r)
        stored_keys.update(k for k, _ in rest)
    return order_rows, line_rows, rejected


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_feed_loads_match_sequential_loop(spark, sf):
    src = sf_dir(sf)
    order_rows, line_rows, rejected = sequential_loads(src)

    got_orders = jobs.load_orders(spark, src).select("orderID", "extracted_at").collect()
    assert sorted((r.orderID, r.extracted_at.replace(tzinfo=None)) for r in got_orders) == sorted(
        (r.orderID, pd.Timestamp(r.extracted_at).tz_convert(None).to_pydatetime()) for r in order_rows
    )

    got_lines = jobs.load_order_details(spark, src).collect()
    got = sorted((_key(tuple(r)[:5]) for r in got_lines), key=repr)
    want = sorted((_key(tuple(r[c] for c in LINE_KEY)) for r in line_rows), key=repr)
    assert len(got) == len(want)
    assert got == want, "stored lines differ"

    got_rejected = jobs.rejected_load_batches(spark, src).collect()
    assert {(r.table_name, r.extract_date) for r in got_rejected} == rejected
