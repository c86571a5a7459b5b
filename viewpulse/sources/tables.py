"""Table access by folder or name: batch reads, rebuilds, published tables.

Input tables are Parquet folders named ``<name>.parquet`` under a root folder,
or tables of a database in Spark's catalog. The root is always an argument;
nothing here knows where data lives.

Tables that jobs replace have a folder per version. A version counts from the
moment Spark marks its write as finished, so readers find the old table or the
new one at any time, and a job that stops midway leaves the old one. Old
versions stay for those who still read them; delete them when nobody does.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


DATABASE = "database:"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch scan of a named table under ``root``: a folder, or
    ``database:<name>`` for a database of the catalog."""
    if root.startswith(DATABASE):
        return spark.table(f"{root.removeprefix(DATABASE)}.{name}")
    return spark.read.parquet(table_path(root, name))


def _versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The versions of a replaced table and whether each is finished, as the
    path to read or an empty text."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        if version := re.fullmatch(r"v(\d+)", status.getPath().getName()):
            own = f"{path.rstrip('/')}/{version[0]}"
            finished = fs.exists(jvm.org.apache.hadoop.fs.Path(f"{own}/_SUCCESS"))
            found[int(version[1])] = own if finished else ""
    return found


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Where the current version of a replaced table lies, if there is one."""
    finished = {nr: own for nr, own in _versions(spark, path).items() if own}
    return finished[max(finished)] if finished else None


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    cluster: bool = True,
) -> str:
    """Create or replace a derived table at ``path`` with a new version;
    returns the folder of that version.

    With ``partition_by`` and ``cluster`` the rows of a table partition are
    first brought together, so that it gets few files instead of one per task.
    Spark spreads a partition that is large over several tasks.
    """
    if partition_by and cluster:
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    version = f"{path.rstrip('/')}/v{max(_versions(df.sparkSession, path), default=0) + 1:06d}"
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version)
    return version


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    merge_schema: bool = True,
    name: str | None = None,
) -> str:
    """Replace a published table, accepting new columns; returns the folder of
    the new version.

    With ``merge_schema`` the columns of the current version that the new rows
    lack are kept as NULL columns, so readers of an older column never break.
    ``name`` is a view in Spark's catalog through which others read the table;
    it is switched to the new version once that is complete.
    """
    old = latest_version(spark, path) if merge_schema else None
    if old:
        missing = [f for f in spark.read.format(fmt).load(old).schema.fields if f.name not in df.columns]
        df = df.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
    version = replace_table(df, path, fmt=fmt)
    if name:
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {fmt}.`{version}`")
    return version


def workspace(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or keep state write there. Raises when the
    setting is absent: on a cluster it must name shared storage.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set")
    return d.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the folder named by ``spark.checkpoint.dir``.

    Cuts the lineage with files on shared storage, so later steps and lost
    executors never recompute the plan behind ``df``.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(workspace(spark))
    return df.checkpoint(eager=True)
