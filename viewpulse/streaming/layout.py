"""Where the pipeline keeps its tables and checkpoints.

Each table lives in ``<root>/tables/<name>.v<N>`` with its stream checkpoint
in ``<root>/checkpoints/<name>.v<N>``. Resetting a table moves it to the next
generation ``N + 1``: a fresh output folder and a fresh checkpoint, while
the old generation stays untouched for readers that still hold it.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_numbers(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """The numbers N for which ``path`` holds a folder ``<prefix>N``, sorted."""
    fs, p = _fs(spark, path)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(m.group(1)) for n in names if (m := re.fullmatch(rf"{re.escape(prefix)}(-?\d+)", n)))


#: What is made from a table, and starts over with it.
DEPENDENTS = {
    "bronze": ("clean", "quarantine", "expectations", "bronze_merged"),
    "clean": ("daily_live", "daily_merged", "clean_merged"),
}


class Layout:
    """Table and checkpoint folders under one root, with generations."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._gen: dict[str, int] = {}

    def _current(self, name: str) -> int:
        if name in self._gen:
            return self._gen[name]
        self._gen[name] = max(child_numbers(self.spark, f"{self.root}/tables", f"{name}.v"), default=0)
        return self._gen[name]

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}.v{self._current(name)}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}.v{self._current(name)}"

    def folder(self, name: str) -> str:
        """The table's folder, made if it isn't there yet."""
        path = self.table(name)
        fs, p = _fs(self.spark, path)
        fs.mkdirs(p)
        return path

    def reset(self, *names: str) -> None:
        """Start tables over in a new generation, with all that depends on
        them. The new folders are made at once, so a run that stops early
        is followed by one that carries on with the same choice."""
        todo = set(names)
        while more := {d for n in todo for d in DEPENDENTS.get(n, ())} - todo:
            todo |= more
        for name in sorted(todo):
            self._gen[name] = self._current(name) + 1
            self.folder(name)
