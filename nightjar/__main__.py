"""Run one job from the command line.

    python -m nightjar <job> <source_dir> [--root DIR] [--output DIR] [--show N]

``--root`` is where jobs that write datasets (loads, exports, marts, the
nightly run) put them.  The job's result is written as parquet to
``--output`` (if given) and its first rows are printed.  The session is built with the recommended settings;
``spark.checkpoint.dir`` should name shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from nightjar import jobs
from nightjar.session import create_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and [n for n, p in inspect.signature(fn).parameters.items() if p.default is p.empty] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="nightjar", description="Run one nightjar job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder with one parquet dataset per source table")
    parser.add_argument("--root", help="folder for the datasets a writing job produces")
    parser.add_argument("--output", help="write the result here as parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    spark = create_session(app_name=f"nightjar-{args.job}")
    job = getattr(jobs, args.job)
    if args.root and "output_root" in inspect.signature(job).parameters:
        result = job(spark, args.source_dir, output_root=args.root)
    else:
        result = job(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
