"""Command line: ``python -m ledgerloom <job> <tables_dir> [--out DIR]``.

Runs one job over the tables in ``tables_dir`` and writes its result as Parquet to ``--out``
(or prints it when no output folder is given). ``python -m ledgerloom list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from ledgerloom.plans import dimension, facts, json_ingest, reconcile, run, storage, synthetic


def jobs() -> dict:
    found = {}
    for module in (facts, dimension, json_ingest, reconcile, run, storage, synthetic):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn).parameters
            params = list(sig)
            rest_defaulted = all(sig[p].default is not inspect.Parameter.empty for p in params[2:])
            if (fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"]
                    and rest_defaulted and not name.startswith("_")):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="ledgerloom")
    parser.add_argument("job")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    args = parser.parse_args()
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return
    spark = SparkSession.builder.appName(f"ledgerloom-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
