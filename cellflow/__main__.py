"""Run one named job from the command line.

    python -m cellflow <job> <source_dir> [--output PATH] [--show N] [--master URL]

The job's result is written as Parquet to ``--output`` when given (a new
folder; an existing one is refused), otherwise its first rows are printed.
``python -m cellflow --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from cellflow.jobs import cleaning, engagement, ingest, insights, layers, models, quality, streams


def job_table() -> dict:
    """Every named job, by name."""
    table = {}
    for module in (cleaning, quality, layers, insights, engagement, ingest, models, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                params = list(getattr(fn, "__code__", None).co_varnames[: fn.__code__.co_argcount]) if hasattr(fn, "__code__") else []
                if params[:2] == ["spark", "source_dir"] and len(params) == 2:
                    table[name] = fn
    return table


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cellflow", description="Run a cellflow job over a folder of input tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--output", help="write the result here as Parquet (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit, else local[*])")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = job_table()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; see --list")
    from cellflow.session import build_session

    spark = build_session(args.master, app_name=f"cellflow-{args.job}")
    result = jobs[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
