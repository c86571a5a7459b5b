"""Storage and column helpers shared by the corpus operators."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewpulse.sources.tables import workspace

# The ASCII white space that separates words: blank, tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"


_shipped: set[str] = set()


def ship_package() -> None:
    """Send this package to the workers of the active session, once.

    Functions that run there are imported, not copied, so that what a process
    has learned (encoded words) lasts from task to task.
    """
    context = SparkSession.active().sparkContext
    if context.applicationId not in _shipped:
        package = __name__.partition(".")[0]
        root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
        archive = os.path.join(tempfile.mkdtemp(prefix=f"{package}-"), package)
        context.addPyFile(shutil.make_archive(archive, "zip", root, package))
        _shipped.add(context.applicationId)


def shared_folder(df: DataFrame, name: str) -> str:
    """A new folder for this run under the folder ``spark.checkpoint.dir`` names."""
    return f"{workspace(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and return it read back.

    Later steps then start from files that every executor can reach, so a
    lost executor costs no more than its own tasks. The schema is given, so
    an empty table reads back as one.
    """
    path = shared_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is read."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_of(column: str) -> Column:
    """The text of a document, empty where it is NULL."""
    return F.coalesce(F.col(column), F.lit(""))


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
