"""Run one job from the command line.

    python -m careflow JOB ROOT [--param NAME=VALUE ...] [--output PATH] [--show N] [--master URL]

``JOB`` is the name of a job in :mod:`careflow.plans.jobs` or
:mod:`careflow.streaming.jobs`, ``ROOT`` the folder of Parquet tables.
``--param`` sets a keyword argument of the job, for instance
``--param duration=90`` for the visit counts or ``--param medication_id=20
--param amount=1`` for a withdrawal; ``null`` passes None and whole numbers
are passed as integers. The result is written as Parquet to ``--output`` if
given, and its first ``--show`` rows are printed. ``--list`` prints the job
names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from careflow.plans import jobs as batch_jobs
from careflow.streaming import jobs as stream_jobs


def available_jobs() -> dict:
    """Job name to job function: the public functions of the two job modules that
    take ``(spark, root)``, need nothing else, and return a DataFrame."""
    found = {}
    for module in (batch_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_root = [p.name for p in params[:2]] == ["spark", "root"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_root and rest_optional and "DataFrame" in str(sig.return_annotation):
                found[name] = fn
    return found


WORDS = {"null": None, "true": True, "false": False}


def parse_params(pairs: list[str]) -> dict:
    """``NAME=VALUE`` strings to keyword arguments: integers, ``true``, ``false`` and ``null``, else text."""
    out = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if value.lower() in WORDS:
            out[name] = WORDS[value.lower()]
        else:
            try:
                out[name] = int(value)
            except ValueError:
                out[name] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m careflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--master", default=None, help="Spark master when no session is configured")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="keyword argument of the job; repeat for several")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"careflow-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    result = found[args.job](spark, args.root, **parse_params(args.param))
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
