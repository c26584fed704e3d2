"""Spark session settings and the shared output folder.

Jobs never pick a machine-local scratch folder on a cluster: every table a
job writes goes under the folder the cluster names in ``spark.checkpoint.dir``
(a shared file system), in a fresh sub-folder per run.  Only a local-mode
session without that setting gets a temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for every job: adaptive execution re-plans joins and
# shuffle sizes at run time and splits skewed join partitions (one user or
# article may hold a large share of all rows); UTC keeps hour keys and
# timestamps aligned.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "clickweave",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint folder).  When neither is set and the session runs in local
    mode, a temporary folder is created and registered; a cluster session
    without the setting is an error, since executors would not share a
    machine-local folder.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor shares")
    found = tempfile.mkdtemp(prefix="clickweave-")
    sc.setCheckpointDir(found)
    return found


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/clickweave/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str) -> str:
    """The folder in which all runs of a job keep something together, such as a log."""
    return f"{shared_dir(spark)}/clickweave/{name}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write a frame that several branches of a job read to the shared folder, and read it back.

    Later branches read only the columns they need of it instead of joining the
    inputs again, and a lost executor recomputes from the stored files.  A join
    whose small side was aggregated on the join key also needs this: Spark can
    split the partition of a hot key only where both sides are read for the join.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
