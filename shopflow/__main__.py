"""Command line: run one job over a folder of shop tables.

    python -m shopflow units_by_product /data/shop            # print the first rows
    python -m shopflow clean_products /data/shop --out /data/clean_products
    python -m shopflow direct_etl /data/shop --database shop  # load into a named warehouse
    python -m shopflow --list

Jobs come from ``shopflow.plans.jobs`` (reports) and ``shopflow.plans.runs``
(jobs that write). ``--out`` saves the result as Parquet instead of printing it.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from .plans import jobs, runs


def available() -> dict:
    found = {}
    for module in (jobs, runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            takes_folder = list(sig.parameters)[:2] == ["spark", "data_dir"]
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if fn.__module__ == module.__name__ and not name.startswith("_") and takes_folder and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--database", help="warehouse that a loading job fills (default: a new one)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    job, named = table[args.job], {}
    if args.database:
        if "database" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} loads no warehouse")
        named["database"] = args.database
    spark = SparkSession.builder.appName(f"shopflow-{args.job}").getOrCreate()
    df = job(spark, args.data_dir, **named)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=60)


if __name__ == "__main__":
    main()
