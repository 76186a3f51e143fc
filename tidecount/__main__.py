"""Run one job from the command line and write or show its result.

    python -m tidecount running_word_count /data/feed --out /data/out/running --format parquet
    python -m tidecount daily_word_count /data/feed --show 20
    python -m tidecount --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tidecount.plans import archives, counts, eventtime, records, socket_lines, udfs, windows

MODULES = (counts, eventtime, records, windows, archives, socket_lines, udfs)


def jobs() -> dict:
    """Every public job of the plan modules taking ``(spark, folder)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            takes_tables = [p.name for p in params[:2]] == ["spark", "folder"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_tables and rest_optional:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidecount", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format for --out (parquet, json, csv, ...)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    if args.job not in table or not args.folder:
        parser.error("give a job name from --list and the folder of tables")
    spark = SparkSession.builder.appName(f"tidecount-{args.job}").getOrCreate()
    result = table[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
