"""Replacing written tables, whole or in part, so that a plain read gives the newest rows.

New files are written beside the old ones, in a folder that readers skip, and only a complete
write is swapped in, by renaming.  What was there before moves to ``_previous``.  Nothing is deleted:
clear ``_previous`` when your retention rules allow.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

NEXT, PREVIOUS = "_next", "_previous"
#: A folder with this file was written by this library and may be replaced.
MARKER = "_creditval"


class Files:
    """The file system that holds ``folder``, by paths."""

    def __init__(self, spark: SparkSession, folder: str):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def folders(self, path: str) -> list[str]:
        """Names of the folders in ``path``, sorted."""
        if not self.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._path(path)) if s.isDirectory())

    def is_empty(self, path: str) -> bool:
        return not len(self._fs.listStatus(self._path(path)))

    def touch(self, path: str) -> None:
        self._fs.create(self._path(path)).close()

    def move(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def put_in_place(self, new: str, target: str, previous: str) -> None:
        """Move ``new`` to ``target``; what is there now goes to ``previous``."""
        if self.exists(target):
            self.move(target, previous)
        self.move(new, target)


def new_name() -> str:
    """A name for one write, which sorts by time."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"


def replace_table(df: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Write ``df`` as the table in ``folder``, in place of what this library wrote there before.

    The earlier copy moves to ``_previous`` in the parent folder.  A folder with other content is left alone
    and raises an error.  ``df`` may read the table it replaces.  Between the two renames the folder is
    absent for a moment.
    """
    folder = folder.rstrip("/")
    parent, _, name = folder.rpartition("/")
    files, write = Files(df.sparkSession, folder), new_name()
    if files.exists(folder) and not files.is_empty(folder) and not files.exists(f"{folder}/{MARKER}"):
        raise FileExistsError(f"{folder} holds files that were not written as a replaceable table")
    new = f"{parent}/{NEXT}/{name}-{write}"
    df.write.mode("errorifexists").format(fmt).save(new)
    files.touch(f"{new}/{MARKER}")
    files.put_in_place(new, folder, f"{parent}/{PREVIOUS}/{name}-{write}")


def append_table(df: DataFrame, folder: str, fmt: str = "parquet") -> None:
    """Add ``df`` to the table in ``folder``; the first write sets it up as replaceable."""
    if Files(df.sparkSession, folder).exists(f"{folder.rstrip('/')}/{MARKER}"):
        df.write.mode("append").format(fmt).save(folder)
    else:
        replace_table(df, folder, fmt)
