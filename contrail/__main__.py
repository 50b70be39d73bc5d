"""Run one job from the command line and show or save its result.

    python -m contrail /path/to/extracts route_revenue --show 20
    python -m contrail /path/to/extracts refresh_warehouse --output /path/to/out
    python -m contrail /path/to/csv-export load_export --store /path/to/stored-tables
    python -m contrail --list

``load_export`` applies a full CSV export to stored source tables, which stay
for the next export, and shows what became of its rows.
"""

from __future__ import annotations

import argparse
import inspect

from contrail import jobs
from contrail.plans.export_load import load_export
from contrail.plans.pipeline import SourceStore

LOAD_EXPORT = "load_export"


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "extracts"]
        and name not in ("stored_table", "warehouse_table")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="contrail", description=__doc__.splitlines()[0])
    parser.add_argument("extracts", nargs="?", help="folder with the raw extract tables")
    parser.add_argument("job", nargs="?", help="job to run (see --list)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--store", help="folder of the stored tables that load_export adds to")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted([*job_names(), LOAD_EXPORT])))
        return 0
    if args.job not in [*job_names(), LOAD_EXPORT]:
        parser.error(f"unknown job {args.job}")
    if args.job == LOAD_EXPORT and not args.store:
        parser.error("load_export needs --store")
    from contrail.session import build_session

    spark = build_session(args.master, app=f"contrail-{args.job}")
    if args.job == LOAD_EXPORT:
        df = load_export(SourceStore(spark, args.store), args.extracts)
    else:
        df = getattr(jobs, args.job)(spark, args.extracts)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
