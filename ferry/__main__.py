"""Run one job from the command line, e.g. under ``spark-submit``.

    spark-submit --py-files ferry.zip ferry/__main__.py migrate_estate /data/export \
        --arg mount=/mnt/replica --out /data/results/migration
    python -m ferry audit_migration /data/export --show 50

The job is any public function of ``ferry.plans.estate`` or ``ferry.plans.shared`` taking
``(spark, folder, ...)``; ``--arg name=value`` passes further keyword arguments. The
result is shown, or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from ferry.plans import estate, migration, shared


def jobs() -> dict:
    """Every job by name: public functions of the job modules taking (spark, folder) and returning a DataFrame."""
    found = {}
    for module in (shared, estate, migration):
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                sig = inspect.signature(fn)
                takes = list(sig.parameters)[:2] in (["spark", "root"], ["spark", "folder"])
                if takes and sig.return_annotation in ("DataFrame", DataFrame):
                    found[name] = fn
    return found


def typed(job, name: str, value: str) -> object:
    """An argument's text as the type that the job's parameter is annotated with."""
    parameter = inspect.signature(job).parameters.get(name)
    kinds = str(getattr(parameter.annotation, "__name__", parameter.annotation)).split(" | ") if parameter else []
    if "bool" in kinds:
        return value.lower() in ("true", "yes", "1")
    return int(value) if "int" in kinds else float(value) if "float" in kinds else value


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="ferry", description="Run one ferry job over a source folder.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the source tables or exports")
    parser.add_argument("--arg", action="append", default=[], metavar="NAME=VALUE", help="extra keyword argument")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    extra = {}
    for item in args.arg:
        name, sep, value = item.partition("=")
        if not sep:
            parser.error(f"--arg needs NAME=VALUE, got {item!r}")
        extra[name] = typed(available[args.job], name, value)
    # Jobs report totals and refused tables as messages.
    logging.basicConfig()
    logging.getLogger("ferry").setLevel(logging.INFO)
    session = spark or SparkSession.builder.appName(f"ferry-{args.job}").getOrCreate()
    result = available[args.job](session, args.folder, **extra)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
