"""The nightly run: loads, audit log, exports, marts, publish and restart."""

import tempfile

from pyspark.sql import functions as F

from nightjar import jobs
from nightjar.sources.tables import Tables

from conftest import sf_dir


def test_load_audit_agrees_with_store_and_rejections(spark):
    src = sf_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="nightjar-audit-")
    audit = jobs.nightly_load_audit(spark, src, root)
    stored = {r.table_name: r.n for r in audit.where("status = 'stored'").groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    assert stored["order_headers"] == spark.read.parquet(f"{root}/order_headers").count()
    assert stored["order_details"] == spark.read.parquet(f"{root}/order_details").count()
    rejected = {(r.table_name, r.extract_date, tuple(r.reasons), r.rows) for r in audit.where("status = 'rejected'").collect()}
    expected = {(r.table_name, r.extract_date, tuple(r.reasons), r.rows) for r in jobs.rejected_load_batches(spark, src).collect()}
    assert rejected == expected


def test_rejected_rows_are_kept_once_per_date(spark):
    from nightjar.plans.staging import StagingStore, load_order_feed

    src = sf_dir("sf0.001")
    t = Tables(spark, src)
    root = tempfile.mkdtemp(prefix="nightjar-rejected-")
    store = StagingStore(spark, root)
    parents = {n: t[n] for n in ("customers", "employees", "shippers")}
    report = load_order_feed(store, t.order_headers, parents)
    kept = spark.read.parquet(f"{root}/_rejected/order_headers").count()
    assert kept == report.agg(F.sum("rows")).first()[0]
    # Repeating the same rejected batches (as after a stop before the log) keeps them once.
    store.keep_rejected("order_headers", spark.read.parquet(f"{root}/_rejected/order_headers"))
    assert spark.read.parquet(f"{root}/_rejected/order_headers").count() == kept
