"""Run one job from the command line.

    python -m ledgerline plans.airline_reports.profit_summary /data/tables
    python -m ledgerline plans.maintenance.delete_treatments /data/tables --target /data/next
    python -m ledgerline plans.checks.primary_key_violations /data/tables --output /data/findings/keys

The job is named by its module path below ``ledgerline`` and its function.
Its result is shown, or written as Parquet with ``--output``. The session is
the one ``spark-submit`` provides; run directly, a local session is started.
"""

from __future__ import annotations

import argparse
import importlib
import os

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run one ledgerline job.")
    parser.add_argument("job", help="module path and function, e.g. plans.airline_reports.profit_summary")
    parser.add_argument("base", help="folder holding <table>.parquet")
    parser.add_argument("--target", help="folder for the tables a changing job writes")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    module_path, _, name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"ledgerline.{module_path}"), name)
    if os.environ.get("PYSPARK_GATEWAY_PORT"):
        # Started by spark-submit: use the session it configured.
        active = SparkSession.builder.getOrCreate()
    else:
        from ledgerline.session import build_local_session

        active = build_local_session()
    kwargs = {"target": args.target} if args.target else {}
    result = job(active, args.base, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
