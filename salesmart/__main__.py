"""Command-line runner: ``python -m salesmart JOB DATA_DIR [options]``.

Runs one job over the raw tables in DATA_DIR and prints its first rows or
writes its result as Parquet. ``--list`` shows the job names.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from salesmart.plans import jobs

#: Jobs that judge a run, with the column that says so; a failed one gives exit code 1.
VERDICTS = {"quality_gate": "passed", "end_to_end_run": "gate_passed"}


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"])


def _parameter(text: str) -> tuple[str, object]:
    """NAME=VALUE with a JSON value; anything else is text."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salesmart", description="Run one salesmart job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet raw tables")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", default=None, help="write the result as Parquet to this folder instead")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, for example n=10 or categories='[\"Sports\"]'")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.data_dir:
        parser.error("JOB and DATA_DIR are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    from salesmart.session import build_session
    spark = build_session(args.master) if args.master else build_session()
    result = getattr(jobs, args.job)(spark, args.data_dir, **dict(map(_parameter, args.set)))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    verdict = VERDICTS.get(args.job)
    return 1 if verdict and result.where(f"NOT {verdict}").count() else 0


if __name__ == "__main__":
    sys.exit(main())
