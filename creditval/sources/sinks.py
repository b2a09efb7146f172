"""Writing result tables.

An export replaces the earlier copy in its folder; an absent or empty table is not exported,
with a warning.  Tables of a single run are written to new folders.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from creditval.sources.swap import replace_table

LOG = logging.getLogger("creditval")

WRITTEN = "written"
SKIPPED = "skipped"

EXPORT_SCHEMA = T.StructType([T.StructField("n_rows", T.LongType()), T.StructField("status", T.StringType())])


@dataclass(frozen=True)
class ExportResult:
    path: str
    n_rows: int
    status: str


def export_table(df: DataFrame | None, path: str, fmt: str = "parquet") -> ExportResult:
    """Write ``df`` to the folder ``path`` in place of an earlier export, so that the folder reads back as
    the same rows and columns; skip it with a warning when it is absent or empty."""
    if df is None:
        LOG.warning("skipping export to %s: table is absent", path)
        return ExportResult(path, 0, SKIPPED)
    if df.isEmpty():
        LOG.warning("skipping export to %s: table is empty", path)
        return ExportResult(path, 0, SKIPPED)
    replace_table(df, path, fmt)
    return ExportResult(path, df.sparkSession.read.schema(df.schema).format(fmt).load(path).count(), WRITTEN)


def export_result_frame(spark: SparkSession, result: ExportResult) -> DataFrame:
    """The outcome of an export as a one-row table (``n_rows, status``)."""
    return spark.createDataFrame([(result.n_rows, result.status)], EXPORT_SCHEMA)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to the new path ``path`` and return the table read back.

    Reading back cuts the lineage: later steps scan the written files rather
    than recomputing the plan, and survive the loss of the executors that
    computed it.  The write fails if ``path`` already holds a table.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)

