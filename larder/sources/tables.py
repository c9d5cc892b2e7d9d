"""Reading and writing layer tables.

Tables are Parquet folders. Partitioned tables keep one folder per value of
the partition column; reading them back with a declared schema gives the
partition column its type even when the folder holds no files.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_source(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A raw table kept as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A layer table, columns in the order of ``schema`` when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    *,
    mode: str = "overwrite",
    overwrite: str = "static",
    skip_if_empty: bool = False,
    cluster: bool = True,
) -> int | None:
    """Write ``df`` as a Parquet table and return the number of rows written.

    ``overwrite="static"`` replaces the whole table; ``"dynamic"`` replaces
    only the partitions present in ``df``. With ``skip_if_empty`` an empty
    ``df`` is not written, the existing table is left as it was, and None is
    returned. Partitioned writes are clustered by the partition columns with
    a rebalance, so each partition value lands in few files and adaptive
    execution splits a hot value over several tasks instead of one.
    """
    if skip_if_empty and df.isEmpty():
        return None
    written = Observation()
    out = df.observe(written, F.count(F.lit(1)).alias("rows"))
    if partition_by and cluster:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode(mode).option("partitionOverwriteMode", overwrite)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    try:
        return int(written.get["rows"])
    except Py4JJavaError:  # Spark drops the observation from a plan that turns out to have no rows
        return 0


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a whole-table write to ``path`` has finished."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed table.

    A whole-table write leaves a ``_SUCCESS`` marker; a table written with
    dynamic partition overwrite may not, so visible (non-hidden) partition
    folders or data files also count.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return False
    if fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")):
        return True
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if not name.startswith((".", "_")):
            return True
    return False
