"""Command line: list the jobs, or run one and write its result as Parquet.

    python -m feedlens list
    python -m feedlens run content_terms /data/feeds /out/content_terms

The session comes from ``spark-submit`` or the environment; set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the job modules whose first parameters are (spark, data_dir)."""
    from feedlens.plans import archive, messages, producer, words
    from feedlens.streaming import jobs as streaming

    found: dict[str, Callable[..., DataFrame]] = {}
    for module in (messages, producer, archive, words, streaming):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job; returns the exit status."""
    parser = argparse.ArgumentParser(prog="feedlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding the landed tables (<name>.parquet)")
    run.add_argument("out_path", help="where to write the result")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"feedlens-{args.job}").getOrCreate()
    registry[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
