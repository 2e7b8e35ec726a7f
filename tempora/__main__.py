"""Run one job from the command line and store its result as Parquet.

    python -m tempora JOB DATA_DIR OUT_PATH [NAME=VALUE ...]
    python -m tempora --list
    spark-submit --py-files tempora.zip tempora/__main__.py JOB DATA_DIR OUT_PATH

``JOB`` is a job name such as ``login_sessions``, ``DATA_DIR`` the folder of
stored tables, and ``OUT_PATH`` a new location for the result. ``NAME=VALUE``
sets a parameter of the job. Jobs that keep a stored table take its path this
way, such as ``log_path`` or ``store``; run again with the same path, they load
only what is new. The session
comes from ``SparkSession.builder.getOrCreate()``, so cluster settings come
from ``spark-submit`` or the Spark defaults.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tempora.plans import activity, enrollment, events, logins, membership, revenue, subscriptions

_MODULES = (logins, events, activity, enrollment, membership, subscriptions, revenue)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of :mod:`tempora.plans` by name."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "data_dir"]:
                    found[name] = fn
    return found


def parameters(job: Callable, settings: Sequence[str]) -> dict[str, str | int | dt.date]:
    """The values of NAME=VALUE ``settings``, as the types that ``job`` declares."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    found: dict[str, str | int | dt.date] = {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in known:
            raise ValueError(f"{job.__name__} has no parameter {name!r}; it has {', '.join(known) or 'none'}")
        declared = str(known[name].annotation)
        found[name] = int(value) if declared == "int" else dt.date.fromisoformat(value) if declared == "dt.date" else value
    return found


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tempora", description="Run a tempora job and store its result.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding one Parquet table per name")
    parser.add_argument("out_path", nargs="?", help="new location for the result table")
    parser.add_argument("settings", nargs="*", metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()[0]
            print(f"{name}: {doc}")
        return 0
    if not (args.job and args.data_dir and args.out_path):
        parser.error("JOB, DATA_DIR and OUT_PATH are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    try:
        settings = parameters(available[args.job], args.settings)
    except ValueError as exc:
        parser.error(str(exc))
    spark = SparkSession.builder.appName(f"tempora-{args.job}").getOrCreate()
    available[args.job](spark, args.data_dir, **settings).write.mode("errorifexists").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
