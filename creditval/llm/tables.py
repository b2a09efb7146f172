"""Helpers for jobs of several steps: tables written between them, and gapless numbering."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditval.session import new_run_dir
from creditval.sources.sinks import write_table

#: Rows reach Python workers in batches of about this many bytes.  Executors hold a batch several times over.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run within this context use batches of ``BATCH_BYTES``; the session's own setting returns afterwards."""
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df``, written to a new folder of the shared checkpoint folder and read back.

    Later steps read the files: they do not compute the rows again, and they
    survive the loss of the executors that did.
    """
    with small_batches(df.sparkSession):
        return write_table(df, new_run_dir(df.sparkSession, name))


def row_fraction(df: DataFrame) -> Column:
    """A number from 0 up to 1 that follows from the values of each row: those below a share are a sample of the whole
    table, the same in any order of rows."""
    values = [df[f.name] for f in df.schema if "map<" not in f.dataType.simpleString()]  # maps have no hash
    return F.pmod(F.xxhash64(*values), F.lit(1 << 30)) / float(1 << 30)


def partitions(spark: SparkSession) -> int:
    """How many parts a shuffle has in this session; grows with the data by the user's setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


#: Counts of up to so many parts of groups are sent to all tasks; more are joined by a shuffle.
BROADCAST_COUNTS = 1_000_000


def numbered(df: DataFrame, group: str, order: str, name: str, groups: int | None = None) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps within each value of ``group``.

    A group of any size is spread over as many parts as a shuffle has.  Rows are
    numbered within their part, and the parts of a group follow one another.
    ``df`` is read twice, so it should be a table rather than a long plan.  If it has at most ``groups``
    groups, and these are few, its rows are shuffled only once.
    Columns of ``df`` must not be named ``_part`` or ``_before``.
    """
    parts = df.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(partitions(df.sparkSession))))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = parts.groupBy(group, "_part").count().select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"),
        F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"),
    )
    if groups is not None and groups * partitions(df.sparkSession) <= BROADCAST_COUNTS:
        counts = F.broadcast(counts)
    own = Window.partitionBy(group, "_part").orderBy(order)
    return (
        parts.withColumn(name, F.row_number().over(own) - 1)
        .join(counts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn(name, F.col(name) + F.col("_before"))
        .drop("_part", "_before", "_group", "_of")
    )
