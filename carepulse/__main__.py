"""Command line: run one query over a raw export folder.

    python -m carepulse QUERY FOLDER [--master local[*]] [--out PATH] [--show N]
                     [--year 2023] [--as-of 2024-07-01] [--k 10] [--staging PATH]

Without ``--out`` the first rows are printed; with it the full result is
written as Parquet.  ``--list`` prints the query names.  The options of the
second line are passed to queries that take them; ``--staging`` names a folder
of published staging tables to report on.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from carepulse.plans.registry import QUERIES
from carepulse.session import apply_sizing, build_session


def _number(text: str) -> int | float:
    return int(text) if text.isdigit() else float(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="carepulse")
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--out", default=None)
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--year", type=int)
    parser.add_argument("--as-of", type=dt.date.fromisoformat)
    parser.add_argument("--k", type=_number)
    parser.add_argument("--staging")
    args = parser.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(sorted(QUERIES)))
        return
    job = QUERIES[args.query]
    options = {name: getattr(args, name) for name in ("year", "as_of", "k", "staging")
               if getattr(args, name) is not None}
    if unknown := sorted(options.keys() - inspect.signature(job).parameters.keys()):
        parser.error(f"{args.query} does not take {', '.join(unknown)}")
    spark = build_session(master=args.master)
    apply_sizing(spark, args.folder, spark.sparkContext.defaultParallelism)
    result = job(spark, args.folder, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
