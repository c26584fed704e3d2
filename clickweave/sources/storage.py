"""Partitioned tables on a shared file system.

A table is a folder of Parquet files with ``key=value`` partition folders.
Loads replace exactly one partition by overwriting its folder (a static
partition overwrite), so a re-run of a day replaces that day and leaves the
others untouched, and an empty result leaves the day empty.  Catalog tables
with comments and explicit partition management use Spark SQL DDL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def partition_path(table: str, spec: dict[str, object]) -> str:
    """Folder of one partition, such as ``<table>/day=20240315``."""
    return table.rstrip("/") + "".join(f"/{k}={v}" for k, v in spec.items())


def replace_partition(df: DataFrame, table: str, spec: dict[str, object],
                      compression: str = "zstd") -> str:
    """Write ``df`` as the only contents of one partition; other partitions stay."""
    out = df.drop(*[k for k in spec if k in df.columns])
    path = partition_path(table, spec)
    out.write.mode("overwrite").option("compression", compression).parquet(path)
    return path


def append_partition(df: DataFrame, table: str, spec: dict[str, object] | None = None,
                     compression: str = "zstd") -> str:
    """Add ``df``'s rows to a partition (or an unpartitioned table), keeping what it holds."""
    spec = spec or {}
    out = df.drop(*[k for k in spec if k in df.columns])
    path = partition_path(table, spec)
    out.write.mode("append").option("compression", compression).parquet(path)
    return path


def read_table(spark: SparkSession, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a partitioned table; partition folders become columns."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", table).parquet(table)


def partition_rows(spark: SparkSession, table: str, key: str = "day") -> DataFrame:
    """Rows per partition of a table: ``(key, rows)``."""
    return read_table(spark, table).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))


def partition_files(spark: SparkSession, table: str, key: str = "day") -> DataFrame:
    """Stored data files and bytes per partition, from a listing of the table's files."""
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet")
               .option("recursiveFileLookup", "false").load(table)
               .select(key, "length"))
    return listing.groupBy(key).agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))


def partition_sizes(spark: SparkSession, table: str, key: str = "day",
                    parts: list[int] | None = None) -> DataFrame:
    """Rows, files and bytes of each stored partition (optionally only listed ones)."""
    out = (partition_rows(spark, table, key).join(partition_files(spark, table, key), key, "full")
           .select(F.col(key).cast("long").alias(key), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                   F.coalesce("files", F.lit(0)).cast("long").alias("files"),
                   F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes")))
    if parts is not None:
        out = out.where(F.col(key).isin([int(p) for p in parts]))
    return out


def _sql_type(t: T.DataType) -> str:
    return t.simpleString()


def create_table(spark: SparkSession, name: str, schema: T.StructType, partition_by: list[str],
                 comment: str, column_comments: dict[str, str], location: str,
                 compression: str = "zstd") -> None:
    """Create a compressed, partitioned Parquet table with table and column comments.

    ``IF NOT EXISTS`` makes a second create a no-op, so existing data is never
    cleared by re-running the job.
    """
    def q(s: str) -> str:
        return s.replace("\\", "\\\\").replace("'", "\\'")

    cols = ", ".join(f"`{f.name}` {_sql_type(f.dataType)} COMMENT '{q(column_comments.get(f.name, ''))}'"
                     for f in schema.fields)
    parts = ", ".join(f"`{p}`" for p in partition_by)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
              f"PARTITIONED BY ({parts}) COMMENT '{q(comment)}' LOCATION '{location}' "
              f"OPTIONS ('compression' '{compression}')")


def _spec_sql(spec: dict[str, object]) -> str:
    return ", ".join(f"`{k}` = {v!r}" if isinstance(v, str) else f"`{k}` = {v}" for k, v in spec.items())


def add_partition(spark: SparkSession, name: str, spec: dict[str, object]) -> None:
    """Register one (empty) partition of a catalog table."""
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({_spec_sql(spec)})")


def drop_partition(spark: SparkSession, name: str, spec: dict[str, object]) -> None:
    """Remove one partition of a catalog table."""
    spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({_spec_sql(spec)})")


def list_partitions(spark: SparkSession, name: str) -> DataFrame:
    """Partitions of a catalog table as rows of ``partition`` text (``day=20240311``)."""
    return spark.sql(f"SHOW PARTITIONS {name}")
