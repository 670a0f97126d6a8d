"""Run one job from the command line.

    python -m pallas records.max_temperature_by_year /data/tables
    spark-submit --master yarn pallas/__main__.py incidents.top_blocks_latest_years /data/tables --save /out/top

The job is ``<module>.<function>`` from ``pallas.plans`` (or
``streaming.jobs.<function>``); it is called with the session and the data
folder.  The result is shown, or written as Parquet to a new folder with
``--save``.  Without ``--master`` the session comes from the launcher's
configuration (``spark-submit``), else a local one is built.
"""

from __future__ import annotations

import argparse
import importlib
import sys
from pathlib import Path

if __package__ in (None, ""):
    # Started as a script (for example by spark-submit): make the package
    # importable from the folder that holds it.
    sys.path.insert(0, str(Path(__file__).resolve().parent.parent))

from pyspark.sql import SparkSession

from pallas.session import build_session


def resolve(job: str):
    module_name, fn_name = job.rsplit(".", 1)
    package = "pallas" if module_name.startswith("streaming") else "pallas.plans"
    return getattr(importlib.import_module(f"{package}.{module_name}"), fn_name)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m pallas", description="Run one pallas job.")
    parser.add_argument("job", help="e.g. records.max_temperature_by_year or streaming.jobs.streaming_out_degree")
    parser.add_argument("data_dir", help="folder holding <table>.parquet")
    parser.add_argument("--save", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not saving")
    parser.add_argument("--master", help="Spark master for a session built here, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = resolve(args.job)(spark, args.data_dir)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
