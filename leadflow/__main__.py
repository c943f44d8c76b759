"""Command line: run the end-to-end refresh, or one job over a table folder.

    python -m leadflow refresh --raw PATH [PATH ...] --history PATH [PATH ...] --out DIR
    python -m leadflow run JOB TABLES_DIR [--out DIR] [--show N]
    python -m leadflow list
"""

from __future__ import annotations

import argparse
import inspect

from leadflow import jobs
from leadflow.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="leadflow", description="CRM lead-funnel analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load, clean, audit and publish the dashboard datasets")
    refresh.add_argument("--raw", nargs="+", required=True, help="lead export files (CSV or Parquet)")
    refresh.add_argument("--history", nargs="+", required=True, help="stage-history files (CSV or Parquet)")
    refresh.add_argument("--out", required=True, help="folder for loaded, cleaned, report and dashboard tables")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session()
    if args.command == "refresh":
        from leadflow.plans.dashboard import refresh_dashboard

        refresh_dashboard(spark, args.raw, args.history, args.out).show(truncate=False)
    else:
        df = getattr(jobs, args.job)(spark, args.tables_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
