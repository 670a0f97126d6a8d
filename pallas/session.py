"""Session helpers and the storage locations that jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Session settings every job in this package assumes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "pallas",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Without ``shuffle_partitions`` a local session gets 8, and a cluster keeps
    its own setting.
    """
    if shuffle_partitions is None and master.startswith("local["):
        shuffle_partitions = 8
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for written tables, stream checkpoints and job outputs.

    This is the folder the cluster names in ``spark.checkpoint.dir``; failing
    that, the parent of the folder set with ``SparkContext.setCheckpointDir``;
    failing that, the session's warehouse folder.  On a cluster that must have
    been set as well: the default one lies on the driver's own disk, where
    executors can't write, and is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        # getCheckpointDir returns a per-application sub-folder of the folder
        # that was set; its parent is stable across applications.
        context_dir = spark.sparkContext.getCheckpointDir()
        root = context_dir.rstrip("/").rsplit("/", 1)[0] if context_dir else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        on_own_disk = root.startswith(("file:", "/")) and root.rstrip("/").endswith("/spark-warehouse")
        if on_own_disk and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under :func:`storage_root` for one run of a job."""
    return f"{storage_root(spark)}/pallas/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back.

    Cuts the lineage and lets several consumers share one computation; the
    copy survives lost executors.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliably checkpoint ``df`` (cutting its lineage) in the session's
    checkpoint folder.  Only when the session has none is one set: the
    storage root itself, so that the root stays the same afterwards."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(storage_root(df.sparkSession))
    return df.checkpoint(eager=True)
