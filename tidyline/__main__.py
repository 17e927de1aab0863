"""Run one job over a folder of staged tables: ``python -m tidyline JOB DATA_DIR``.

Prints the first rows of the job's result; jobs that store tables write them
below the session workspace as usual. ``--list`` shows the available jobs.
"""

from __future__ import annotations

import argparse
import inspect

from tidyline.plans import appstore, audits, catalogue, film_documents, insights, links, order_graph, regional
from tidyline.plans import staging
from tidyline.session import build_session

JOB_MODULES = (catalogue, regional, links, staging, audits, insights, appstore, film_documents, order_graph)


def jobs() -> dict:
    """Every public plan function taking (spark, data_dir) and returning a DataFrame."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and len(required) == 2:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidyline", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; use --list")
    spark = build_session(f"tidyline {args.job}", master=args.master)
    available[args.job](spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
