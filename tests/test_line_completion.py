"""Lines get their order from a second stream: any split, either stream ahead, stops and replays."""

import random
import tempfile

from nightjar import catalog
from nightjar.sources.tables import read_table
from nightjar.streaming import feeds
from nightjar.streaming.completion import CompletedLinesSink, both_feeds

from conftest import sf_dir
from helpers import make, ts


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _made_up(spark):
    """Orders and lines made up for the test, each at the edge of some limit."""
    headers = [
        {"orderID": 1, "customerID": "FIRST", "extracted_at": ts("2022-01-01 00:00:00")},
        {"orderID": 1, "customerID": "FIRST", "extracted_at": ts("2022-01-01 00:00:00")},
        {"orderID": 1, "customerID": "AGAIN", "extracted_at": ts("2022-03-01 00:00:00")},
        {"orderID": 2, "customerID": "LATER", "extracted_at": ts("2022-01-31 00:00:00")},
        {"orderID": 3, "customerID": "MISSED", "extracted_at": ts("2022-01-31 00:00:01")},
    ]
    lines = [
        (1, "2022-01-01 00:00:00", "FIRST"),
        (1, "2023-01-01 00:00:00", "FIRST"),  # exactly 365 days after
        (1, "2023-01-01 00:00:00", "FIRST"),
        (1, "2023-01-01 00:00:01", "AGAIN"),
        (1, "2023-03-02 00:00:00", None),
        (2, "2022-01-01 00:00:00", "LATER"),  # exactly 30 days before
        (3, "2022-01-01 00:00:00", None),
        (4, "2022-01-01 00:00:00", None),
        (4, "2023-04-01 00:00:00", None),
        (None, "2022-01-02 00:00:00", None),
    ]
    details = [{"orderID": o, "extracted_at": ts(t)} for o, t, _ in lines]
    return headers, details, sorted(((o, ts(t).replace(tzinfo=None), c) for o, t, c in lines), key=repr)


def _steps(headers: int, lines: int, seed: int) -> list[tuple[int, int]]:
    """How many rows of either stream have arrived after each micro-batch."""
    rnd = random.Random(seed)
    done, steps = [0, 0], []
    while done != [headers, lines]:
        ahead = rnd.randrange(2)
        done[ahead] = min(done[ahead] + rnd.randint(1, 4), (headers, lines)[ahead])
        steps.append(tuple(done))
    return steps


def test_result_does_not_depend_on_the_split(spark):
    headers, details, expected = _made_up(spark)
    headers.sort(key=lambda r: r["extracted_at"])
    details.sort(key=lambda r: r["extracted_at"])
    ends = (len(headers), len(details))
    splits = [[ends], [(ends[0], 0), ends], [(0, ends[1]), ends], _steps(*ends, seed=1)]
    for steps in splits:
        sink = CompletedLinesSink(spark, f"{tempfile.mkdtemp(prefix='nightjar-await-')}/table")
        h = d = 0
        for number, (to_h, to_d) in enumerate(steps):
            batch = both_feeds(make(spark, "order_headers", headers[h:to_h]), make(spark, "order_details", details[d:to_d]))
            sink(batch, number)
            h, d = to_h, to_d
        assert _rows(sink.table().select("orderID", "extracted_at", "customerID")) == expected, steps


def test_lines_and_orders_expire(spark):
    headers, details, _ = _made_up(spark)
    sink = CompletedLinesSink(spark, f"{tempfile.mkdtemp(prefix='nightjar-await-')}/table")
    sink(both_feeds(make(spark, "order_headers", headers), make(spark, "order_details", details)), 0)
    # the order stream has passed every line of early 2022 by more than 30 days, but none of 2023
    assert {r.extracted_at.year for r in sink._waiting_after(0).collect()} == {2023}
    newest_line = sink._commit(0)["newest_line"]
    assert sink._orders(1, newest_line).isEmpty()


def test_stopped_batch_is_replayed(spark):
    headers, details, expected = _made_up(spark)
    root = tempfile.mkdtemp(prefix="nightjar-await-")
    sink = CompletedLinesSink(spark, f"{root}/table")
    both = [
        both_feeds(make(spark, "order_headers", headers[:2]), make(spark, "order_details", details)),
        both_feeds(make(spark, "order_headers", headers[2:]), make(spark, "order_details", [])),
    ]
    sink(both[0], 0)
    before = _rows(sink.table())

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    stopping = CompletedLinesSink(spark, f"{root}/table")
    stopping._completed = stop  # its orders are stored, its lines are not
    try:
        stopping(both[1], 1)
    except Stopped:
        pass
    assert _rows(sink.table()) == before
    for _ in range(2):
        sink(both[1], 1)
        assert _rows(sink.table().select("orderID", "extracted_at", "customerID")) == expected


def test_stream_resumes_from_its_checkpoint(spark):
    root = tempfile.mkdtemp(prefix="nightjar-await-")
    source = sf_dir("sf0.001")
    whole = CompletedLinesSink(spark, f"{root}/whole")
    tables = {t: read_table(spark, source, t) for t in ("order_headers", "order_details")}
    whole(both_feeds(*tables.values()), 0)
    for part, years in enumerate(("year(extracted_at) < 2023", "year(extracted_at) >= 2023")):
        for name, table in tables.items():
            table.where(years).coalesce(1).write.parquet(f"{root}/{name}/{part}")
        run = feeds.complete_order_lines(
            spark, f"{root}/order_headers/*", f"{root}/order_details/*", f"{root}/table", f"{root}/ckpt", max_files_per_trigger=1
        )
        feeds.run_available(run)
    got = CompletedLinesSink(spark, f"{root}/table").table()
    assert got.columns[:6] == catalog.columns("order_details")
    assert _rows(got) == _rows(whole.table())
