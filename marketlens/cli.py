"""Command line: list the jobs, or run one over a deployment folder.

    python -m marketlens list
    python -m marketlens run sector_summary /data/markets --show 20
    python -m marketlens run report_run /data/markets --config stock.properties
    python -m marketlens run configured_cycle /data/markets --config stock.properties
    python -m marketlens run history_dedup /data/markets --out /data/out/compacted

Jobs are the ``*_job`` functions of :mod:`marketlens.plans` and
:mod:`marketlens.streaming.jobs`. ``--config`` reads report settings from a
properties file (``[report]`` section) for the jobs that take them, and is an error
for the others; ``configured_cycle`` uses the whole file. ``--out``
writes the result as Parquet, replacing the folder; otherwise the first rows
are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from marketlens.config import ReportSettings, read_properties
from marketlens.plans import audits, cycle, loads, reports, research, scans, upkeep
from marketlens.streaming import jobs as streaming
from marketlens.streaming import volume_alert

_MODULES = (reports, audits, loads, scans, research, upkeep, cycle, streaming, volume_alert)


def available_jobs() -> dict[str, object]:
    """Job name -> job function, collected from the plan modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, callable):
            if name.endswith("_job") and not name.startswith("_"):
                found[name[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def _summary(fn) -> str:
    doc = inspect.getdoc(fn) or ""
    return doc.splitlines()[0] if doc else ""


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a deployment folder")
    run.add_argument("job")
    run.add_argument("tables", help="deployment folder holding <table>.parquet")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--config", help="properties file with a [report] section")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name:28s} {_summary(fn)}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    fn = jobs[args.job]
    kwargs = {}
    takes = inspect.signature(fn).parameters
    if "config" in takes:
        if not args.config:
            parser.error(f"{args.job} needs --config")
        kwargs["config"] = args.config
    elif args.config:
        if "settings" not in takes or not isinstance(takes["settings"].default, ReportSettings):
            parser.error(f"{args.job} takes no --config")
        kwargs["settings"] = read_properties(args.config)[1]

    from pyspark.sql import SparkSession

    from marketlens.session import configure

    spark = configure(SparkSession.builder.appName(f"marketlens {args.job}").getOrCreate())
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
