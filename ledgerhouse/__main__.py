"""Run one job from the command line.

    python -m ledgerhouse JOB FOLDER [--save PATH] [--show N] [--out PATH] [--as-of TIME]
                          [--look-back HOURS] [--tolerance PERCENT] [--grains LIST]

JOB is the name of a job in ``ledgerhouse.plans`` (for example ``account_warehouse_run``,
``reconciliation_run`` or ``refresh_operation_rollup``); FOLDER holds the raw tables. The
session comes from the environment (``spark-submit`` settings or a local default). The
job's result is saved as Parquet with ``--save`` or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerhouse.plans import account, delivery, flow, generate, ledger, reports, rollup
from ledgerhouse.session import RECOMMENDED_CONF

MODULES = (account, delivery, reports, ledger, rollup, flow, generate)


def hours(text: str) -> dt.timedelta:
    return dt.timedelta(hours=float(text))


#: Settings that a job may take: how to read them, and what they mean.
SETTINGS = {
    "out": (str, "folder for the job's tables; a later run with the same folder continues from them"),
    "as_of": (dt.datetime.fromisoformat, "time of the run, for example '2024-04-01 06:00:00'"),
    "look_back": (hours, "hours before the run in which loaded rows count as new"),
    "tolerance": (Decimal, "largest amount gap, in percent, that may still be published"),
    "grains": (lambda text: tuple(text.split(",")), "periods of the rollup, for example DAY,WEEK,MONTH"),
}


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerhouse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--save", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    for name, (kind, text) in SETTINGS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", type=kind, help=text)
    args = parser.parse_args(argv)
    job = find_job(args.job)
    settings = {name: value for name in SETTINGS if (value := getattr(args, name)) is not None}
    if unknown := settings.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} has no setting {', '.join(sorted(unknown))}")
    builder = SparkSession.builder.appName(f"ledgerhouse {args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = job(spark, args.folder, **settings)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
