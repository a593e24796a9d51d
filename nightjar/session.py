"""Session settings and shared scratch locations.

Jobs receive a ``SparkSession``; they never create one.  ``create_session`` is a
convenience for command-line use and tests.  ``scratch_path`` hands out fresh
folders under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
so intermediate tables survive the loss of any executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution with skew
# splitting and partition coalescing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
}

# Tables that are written whole and read again: a third smaller than by default.
COMPACT = {"compression": "zstd"}


def create_session(master: str | None = None, app_name: str = "nightjar", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster ``spark.checkpoint.dir`` must name shared storage.  Only a
    local-mode session without the setting (a single machine, as in tests) gets
    a private temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        import tempfile

        root = tempfile.mkdtemp(prefix="nightjar-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/nightjar/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialize ``df`` as parquet in the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan) like a reliable ``checkpoint()``, but computes the
    plan once - ``checkpoint()`` runs it a second time to write it unless it is
    cached - and the read-back is columnar, so later filters and projections
    push down into the scan.
    """
    path = scratch_path(df.sparkSession, "stage")
    df.write.mode("errorifexists").parquet(path, **COMPACT)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(tasks: dict, max_workers: int = 4) -> dict:
    """Run independent Spark actions from several threads and wait for all.

    Spark schedules jobs submitted from different threads side by side, so
    small independent steps (loads of unrelated tables, exports) share the
    cluster instead of queueing.  Every task runs to the end; if any failed,
    one error naming all failures is raised afterwards.
    """
    from concurrent.futures import ThreadPoolExecutor

    results, failures = {}, {}
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as exc:
                failures[name] = exc
    if len(failures) == 1:
        raise next(iter(failures.values()))
    if failures:
        first = next(iter(failures.values()))
        raise RuntimeError(f"failed: {sorted(failures)}: {first}") from first
    return results
