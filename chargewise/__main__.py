"""Command line: run one query over a folder of landed tables.

    python -m chargewise <query> <folder> [--output PATH] [--show N] [--master local[8]]

Without ``--output`` the first rows are printed; with it the result is
written as Parquet. ``python -m chargewise --list`` names the queries.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from chargewise.plans import batch, jobs, streams
from chargewise.session import build_session


def available() -> dict:
    found = {}
    for module in (batch, jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (not name.startswith("_") and fn.__module__ == module.__name__
                    and params[:2] == ["spark", "base_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chargewise")
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.folder:
        parser.error(f"unknown query or missing folder: {args.query}")
    spark = build_session(master=args.master)
    result = queries[args.query](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
