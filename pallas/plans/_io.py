"""Output locations shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pallas.session import run_folder, storage_root
from pallas.sources.sinks import new_version_folder


def output_folder(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """Where one run of a job writes: a new version folder inside the
    caller's ``out_dir``, or a fresh run folder under the shared storage
    root.  Nothing that exists is ever overwritten."""
    return new_version_folder(out_dir) if out_dir else run_folder(spark, job)


def derived_table_folder(source: DataFrame, job: str) -> str:
    """Where the table that ``job`` derives from the files of ``source`` is kept:
    the same folder as long as neither the files nor their times change, so that a
    later run finds the table of an earlier one.  Sources whose files Spark doesn't
    tell get a fresh folder."""
    spark = source.sparkSession
    file = ["_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"]
    try:
        files = source.select(*file).distinct()
    except AnalysisException:
        return run_folder(spark, job)
    state = files.agg(F.hex(F.bit_xor(F.xxhash64(*files.columns))), F.count(F.lit(1))).first()
    return f"{storage_root(spark)}/pallas/{job}/of_{state[0]}_{state[1]}"
