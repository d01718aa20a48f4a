"""Run one job and store its result.

    python -m growthlens list
    python -m growthlens <job> <data_dir> <output_path> [--format parquet|csv|json] [--mode errorifexists]

``data_dir`` holds the site's tables as ``<name>.parquet``.  Jobs that write
intermediate data use the session's ``spark.checkpoint.dir``; pass it with
``--conf spark.checkpoint.dir=...`` to spark-submit or set it in the cluster
defaults.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from growthlens.plans import activity, approx, attributes, cohorts, modelling, profiles, roundtrips, text
from growthlens.session import build_session
from growthlens.streaming import activity_streams, upsert

_MODULES = (activity, profiles, cohorts, attributes, modelling, roundtrips, text, approx,
            activity_streams, upsert)


def jobs() -> dict[str, Callable]:
    """Every public job ``f(spark, data_dir, ...)`` of the plan modules."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="growthlens", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("give a job from 'list', the tables folder and an output path")
    spark = build_session(f"growthlens-{args.job}")
    result = available[args.job](spark, args.data_dir)
    result.write.mode(args.mode).format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
