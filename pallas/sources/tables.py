"""Tables in a data folder, read as batches or as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from pallas.sources.csv import read_csv, read_quoted_export
from pallas.sources.mail import read_mailboxes
from pallas.sources.text import MAX_FILE_AGE, read_lines

#: Columns of the tables that may also arrive as CSV files with a header row.
CSV_SCHEMAS = {
    "incidents": "id bigint, case_number string, date string, block string, iucr string, primary_type string, "
    "description string, location_description string, arrest boolean, domestic boolean, beat string, district int, "
    "ward int, community_area int, fbi_code string, x_coordinate double, y_coordinate double, year int, "
    "updated_on string, latitude double, longitude double, location string",
    "monthly_rates": "year int, jan double, feb double, mar double, apr double, may double, jun double, "
    "jul double, aug double, sep double, oct double, nov double, dec double",
}

PAYMENTS_SCHEMA = (
    "user1 bigint, user2 bigint, transaction_type string, datetime timestamp_ntz, description string, "
    "is_business boolean, story_id string"
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``<data_dir>/<name>.parquet`` as a DataFrame.

    Where there is none, raw files are read instead: CSV files at ``<name>.csv``
    for the tables in :data:`CSV_SCHEMAS` and for ``payments``, one message per file below the folder
    ``mail_files``, and for tables of lines the text files at ``<name>.txt``.
    Each path can be a file or a folder of files.
    """
    raw = f"{data_dir.rstrip('/')}/{name}"
    try:
        return spark.read.parquet(table_path(data_dir, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        if name in CSV_SCHEMAS:
            return read_csv(spark, f"{raw}.csv", CSV_SCHEMAS[name])
        if name == "payments":
            return read_quoted_export(spark, f"{raw}.csv", PAYMENTS_SCHEMA)
        if name == "mail_files":
            return read_mailboxes(spark, raw)
        if name.endswith("_lines"):
            return read_lines(spark, f"{raw}.txt")
        raise


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The same table as an unbounded stream of its files.

    New files that appear in the table's folder are picked up by later
    micro-batches.  A table stored as a single file is streamed from its
    parent folder with a file-name filter, since the file source watches
    folders.  The file source normally skips files whose modification time
    is more than a week older than the newest file it has seen; a delivery
    of old exports must still count, so that age limit is set far out.
    """
    path = table_path(data_dir, name)
    batch = spark.read.parquet(path)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    single_file = file_system.getFileStatus(location).isFile()
    reader = spark.readStream.schema(batch.schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)
