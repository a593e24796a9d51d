"""Streaming jobs give the batch answer whatever the micro-batch split, and survive restarts."""

import random
import tempfile

from pyspark.sql import functions as F

from nightjar import catalog
from nightjar.operators.versions import expand_copies, first_delivered_lines, first_versions
from nightjar.sources.tables import read_table
from nightjar.streaming import feeds

from conftest import sf_dir


def _split_feed(spark, table: str, parts: int, seed: int) -> tuple[str, list[str]]:
    """Write the feed as ``parts`` files in random row order (dates out of order across files)."""
    rows = read_table(spark, sf_dir("sf0.001"), table)
    rnd = random.Random(seed)
    salted = rows.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    root = tempfile.mkdtemp(prefix="nightjar-feed-")
    stage = f"{root}/stage"
    salted.write.partitionBy("_part").parquet(stage)
    order = list(range(parts))
    rnd.shuffle(order)
    files = []
    for i, p in enumerate(order):
        target = f"{root}/feed/{i:03d}"
        spark.read.parquet(f"{stage}/_part={p}").coalesce(1).write.parquet(target)
        files.append(target)
    return root, files


def _lines(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_line_ingest_matches_batch_for_any_split_and_restart(spark):
    root, files = _split_feed(spark, "order_details", 5, seed=3)
    expected = _lines(expand_copies(first_delivered_lines(read_table(spark, sf_dir("sf0.001"), "order_details"))).select(
        *catalog.columns("order_details")))
    sink, ckpt = f"{root}/table", f"{root}/ckpt"
    live = f"{root}/live"
    # First run sees two files, the restarted run the rest; the checkpoint carries progress.
    for step, take in enumerate((files[:2], files[2:])):
        for f in take:
            spark.read.parquet(f).write.mode("overwrite").parquet(f"{live}/{f.rsplit('/', 1)[1]}")
        q = feeds.ingest_order_lines(spark, f"{live}/*", sink, ckpt, max_files_per_trigger=1)
        feeds.run_available(q)
    got = _lines(feeds.order_lines_sink(spark, sink).table(catalog.columns("order_details")))
    assert got == expected


def test_first_versions_stream_matches_batch(spark):
    root, files = _split_feed(spark, "order_headers", 4, seed=11)
    expected = _lines(first_versions(read_table(spark, sf_dir("sf0.001"), "order_headers")))
    sink, ckpt = f"{root}/table", f"{root}/ckpt"
    q = feeds.stream_first_versions(spark, f"{root}/feed/*", sink, ckpt, max_files_per_trigger=1)
    feeds.run_available(q)
    got = _lines(feeds.first_versions_sink(spark, sink).table(catalog.columns("order_headers")))
    assert got == expected


def test_replayed_batch_adds_nothing(spark):
    root = tempfile.mkdtemp(prefix="nightjar-sink-")
    sink = feeds.order_lines_sink(spark, f"{root}/table")
    batch = read_table(spark, sf_dir("sf0.001"), "order_details").limit(200)
    sink(batch, 0)
    first = _lines(sink.table(catalog.columns("order_details")))
    sink(batch, 0)
    assert _lines(sink.table(catalog.columns("order_details"))) == first


def test_interrupted_batch_replays_to_the_same_table(spark):
    root = tempfile.mkdtemp(prefix="nightjar-sink-")
    sink = feeds.first_versions_sink(spark, f"{root}/table")
    heads = read_table(spark, sf_dir("sf0.001"), "order_headers")
    sink(heads.limit(300), 0)
    sink(heads, 1)
    once = _lines(sink.table(catalog.columns("order_headers")))
    # Forget the commit of batch 1, as if the job stopped before recording it, and replay it.
    spark.read.parquet(f"{root}/table/_commits").where("batch_id = 0").write.mode("overwrite").parquet(f"{root}/commits0")
    spark.read.parquet(f"{root}/commits0").write.mode("overwrite").parquet(f"{root}/table/_commits")
    sink(heads, 1)
    assert _lines(sink.table(catalog.columns("order_headers"))) == once
    assert once == _lines(first_versions(heads))


def test_batches_touch_only_their_ranges_of_orders(spark):
    root = tempfile.mkdtemp(prefix="nightjar-sink-")
    heads = read_table(spark, sf_dir("sf0.001"), "order_headers")
    sink = feeds.first_versions_sink(spark, f"{root}/table")
    sink.range_span = 100
    later = F.col("extracted_at") >= "2023-01-01"
    for number, part in enumerate((heads.where(later), heads.where(~later), heads.where(later))):
        sink(part, number)
    assert _lines(sink.table(catalog.columns("order_headers"))) == _lines(first_versions(heads))
    stored = spark.read.parquet(f"{root}/table/data")
    assert stored.select("_range").distinct().count() > 2
    # orders delivered again later are compared and not stored a second time
    assert stored.where("_batch = 2").isEmpty()
