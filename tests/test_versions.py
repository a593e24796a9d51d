"""Versions of orders that are kept with all their columns."""

from nightjar.operators.versions import first_versions, latest_versions, whole_versions

from helpers import make, ts


def test_versions_of_whole_rows_move_only_orders_delivered_again(spark):
    deliveries = [(1, "2021-01-02"), (1, "2021-01-05"), (2, "2021-01-02"), (None, "2021-01-03"), (None, "2021-01-04")]
    headers = make(spark, "order_headers", [{"orderID": i, "extracted_at": ts(day)} for i, day in deliveries])
    for latest, expected in ((False, first_versions(headers)), (True, latest_versions(headers))):
        found = whole_versions(headers, latest)
        assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
    once = headers.where("orderID = 2")
    assert whole_versions(once, latest=True).count() == 1
