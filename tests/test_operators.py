"""Operators checked against brute force on small made-up inputs."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from nightjar.functions import line_revenue, month_label, split_words, utc_date
from nightjar.operators.hierarchy import reporting_chain
from nightjar.operators.prefix import count_strictly_below, prefix_sum
from nightjar.operators.versions import expand_copies, first_delivered_lines

from helpers import dec, make, ts


def test_line_revenue_rounds_discount_before_subtracting(spark):
    df = spark.createDataFrame(
        [(dec("0.0001"), dec("0.005"), 1000), (dec("10.5"), dec("0.25"), -3), (None, dec("0.1"), 1), (dec("1.2345"), dec("0.0001"), 7)],
        "p decimal(18,4), d decimal(5,4), q int",
    )
    got = [r[0] for r in df.select(line_revenue("p", "d", "q")).collect()]
    assert got == [Decimal("0.099000"), Decimal("-23.625000"), None, Decimal("8.640639")]


def test_month_label_and_utc_date_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(ts("2021-03-01T02:00:00"),)], "t timestamp")
        row = df.select(utc_date("t").cast("string"), month_label(utc_date("t"))).first()
        assert tuple(row) == ("2021-03-01", "2021-03-01")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_split_words_keeps_empty_tokens(spark):
    df = spark.createDataFrame([(" a  b\tc ",)], "text string")
    assert df.select(split_words("text")).first()[0] == ["", "a", "", "b\tc", ""]


def test_first_delivered_lines_keeps_first_date_copies(spark):
    day1, day1b, day2 = ts("2021-01-01T01:00:00"), ts("2021-01-01T23:00:00"), ts("2021-01-02T00:30:00")
    rows = [
        # two identical copies on day 1, a repeat on day 2 (dropped)
        dict(orderID=1, productID=5, unitPrice=dec("2"), quantity=3, discount=None, extracted_at=day1),
        dict(orderID=1, productID=5, unitPrice=dec("2"), quantity=3, discount=None, extracted_at=day1),
        dict(orderID=1, productID=5, unitPrice=dec("2"), quantity=3, discount=None, extracted_at=day2),
        # a later delivery the same UTC day also stays
        dict(orderID=1, productID=5, unitPrice=dec("2"), quantity=3, discount=None, extracted_at=day1b),
        # corrected quantity on day 2 is a new line
        dict(orderID=1, productID=5, unitPrice=dec("2"), quantity=4, discount=None, extracted_at=day2),
        # NULL keys compare equal
        dict(orderID=None, productID=None, unitPrice=None, quantity=None, discount=None, extracted_at=day2),
        dict(orderID=None, productID=None, unitPrice=None, quantity=None, discount=None, extracted_at=day1),
    ]
    got = expand_copies(first_delivered_lines(make(spark, "order_details", rows)))
    out = sorted((r.orderID, r.quantity, r.extracted_at.isoformat()) for r in got.collect() if r.orderID)
    assert len([r for r in got.collect() if r.orderID is None]) == 1
    assert out == sorted([
        (1, 3, day1.replace(tzinfo=None).isoformat()),
        (1, 3, day1.replace(tzinfo=None).isoformat()),
        (1, 3, day1b.replace(tzinfo=None).isoformat()),
        (1, 4, day2.replace(tzinfo=None).isoformat()),
    ])


def test_prefix_sum_matches_running_total(spark):
    rnd = random.Random(5)
    data = [(i, rnd.choice([0, 1, 2, 5, 5, 9]) * 1.0) for i in range(400)]
    df = spark.createDataFrame(data, "id int, v double")
    got = prefix_sum(df, [F.col("v").desc(), F.col("id").asc()], "v", "before", "total", partitions=7).collect()
    ordered = sorted(data, key=lambda r: (-r[1], r[0]))
    running, expect = 0.0, {}
    for i, v in ordered:
        expect[i] = running
        running += v
    assert {r.id: r.before for r in got} == expect
    assert {r.total for r in got} == {running}


def test_count_strictly_below(spark):
    values = [3, 1, 1, 4, None, 4, 4, 2]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r.id: (r.w, r._n) for r in count_strictly_below(df, "v", "w").collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            assert got[i][0] is None
        else:
            assert got[i] == (sum(1 for x in present if x < v), len(present))


def test_reporting_chain_stops_at_cycles_and_unknown_managers(spark):
    # Made-up hierarchy: 1 <- 2 <- 3, a cycle 4 <- 5 <- 4, and 6 reporting to unknown 99.
    emps = make(spark, "employees", [
        {"employeeID": 1, "reportsTo": None},
        {"employeeID": 2, "reportsTo": 1},
        {"employeeID": 3, "reportsTo": 2},
        {"employeeID": 4, "reportsTo": 5},
        {"employeeID": 5, "reportsTo": 4},
        {"employeeID": 6, "reportsTo": 99},
    ])
    got = sorted(tuple(r) for r in reporting_chain(emps).collect())
    assert got == [
        (2, 1, 1, 1),
        (3, 1, 2, 1),
        (3, 2, 1, 1),
        (4, 5, 1, 5),
        (5, 4, 1, 4),
        (6, 99, 1, 99),
    ]


def test_lines_of_orders_are_collapsed_by_date(spark):
    line = {"orderID": 1, "productID": 5, "quantity": 2}
    hours = ["2021-01-01T05:00", "2021-01-01T09:00", "2021-01-02T05:00"]
    lines = make(spark, "order_details", [line | {"extracted_at": ts(hour)} for hour in hours])
    (row,) = first_delivered_lines(lines, of_orders=True).collect()
    assert (row.orderID, row.copies) == (1, 2) and "extracted_at" not in row
    assert sorted(r.extracted_at.hour for r in first_delivered_lines(lines).collect()) == [5, 9]
