"""Keys, references and differences found in the data equal those of plain Python over all rows."""

from itertools import combinations

import pytest

from nightjar import catalog
from nightjar.plans import discovery
from nightjar.plans.discovery import candidate_keys, smallest_keys
from nightjar.plans.quality import snapshot_diff
from nightjar.sources.tables import Tables

from conftest import sf_dir
from helpers import d, dec, make, ts


def _keys_by_trial(df, longest=None):
    """Every column set from small to large, tried on all rows."""
    rows, found = set(map(tuple, df.collect())), set()
    for size in range(1, (longest or len(df.columns)) + 1):
        for places in combinations(range(len(df.columns)), size):
            names = frozenset(df.columns[i] for i in places)
            if rows and not any(key <= names for key in found) and len({tuple(r[i] for i in places) for r in rows}) == len(rows):
                found.add(names)
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("table", ["order_details", "employee_territories", "products", "customers", "order_headers"])
def test_smallest_keys_equal_a_full_trial(spark, folder, table):
    df = Tables(spark, sf_dir(folder))[table]
    found = smallest_keys(df)
    longest = 5 if table == "order_headers" else None
    assert {key for key in found if longest is None or len(key) <= longest} == _keys_by_trial(df, longest)


def test_keys_of_odd_tables(spark):
    rows = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (1, 2, "a"), (2, None, "A")], "`a b` int, c int, `d.e` string")
    assert smallest_keys(rows) == {frozenset(["a b", "c"]), frozenset(["c", "d.e"])}
    assert smallest_keys(rows.where("c = 2")) == {frozenset([c]) for c in rows.columns}
    empty = make(spark, "shippers", [])
    assert candidate_keys({"shippers": empty, "copies": rows.limit(0)}).collect() == []


def test_many_rows_are_never_compared_in_many_column_sets(spark, monkeypatch):
    # Made-up rows: "a" and "b" identify a row only together, which the last rows show.
    rows = spark.range(0, 5000, 1, 4).selectExpr(
        "if(id >= 4990, id - 10, id) a", "if(id = 4999, 4988, id) b", "id % 7 c", "if(id % 2 = 0, null, 'x') d", "id DIV 4 e"
    ).repartition(4).union(spark.range(300).selectExpr("0L", "0L", "0L", "cast(null as string)", "0L"))
    expected = _keys_by_trial(rows)
    compared, agreements = [], discovery._agreements
    monkeypatch.setattr(discovery, "COMPARED_ROWS", 100, raising=False)
    monkeypatch.setattr(discovery, "_agreements", lambda df, sets: compared.append(df.count()) or agreements(df, sets))
    assert smallest_keys(rows) == expected
    assert max(compared) < 2000


def test_snapshot_diff(spark):
    first = {"customerID": "AAAAAA", "freight": dec("1.0000"), "shipName": "é", "extracted_at": ts("2021-01-02")}
    staged = make(spark, "order_headers", [{"orderID": i, **first} for i in (1, 2, 3)])
    later = {**first, "extracted_at": ts("2021-02-01")}
    changed = {**later, "shippedDate": d("2021-01-20"), "freight": None, "shipName": "é"}
    source = make(spark, "order_headers", [{"orderID": 1, **later}, {"orderID": 2, **changed}, {"orderID": 3, **first}, {"orderID": 4, **later}])
    found = {r.orderID: (r.difference, r.changed_columns, r.staged_at is None) for r in snapshot_diff(staged, source).collect()}
    assert found == {2: ("changed", ["freight", "shipName", "shippedDate"], False), 4: ("missing", [], True)}


def test_every_declared_reference_is_among_the_discovered(spark):
    from nightjar import jobs

    found = jobs.foreign_key_discovery(spark, sf_dir("sf0.001")).where("declared")
    assert {(r.child_table, r.child_column) for r in found.collect()} == {(fk.child, fk.column) for fk in catalog.FOREIGN_KEYS}
