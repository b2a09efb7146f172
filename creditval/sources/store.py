"""A stored table that takes updates in place, such as the validation base.

Rows lie in buckets within the month of their date.  A merge first finds out which updates
are newer than what is stored, reading only keys and versions of the months in question.  Then it
rewrites the buckets these fall into and leaves all other files as they are.  So the same
merge twice changes nothing, and a few restatements do not rewrite a month.

New buckets are written beside the table and swapped in once all of them are complete.  If a run
stops in between, the next merge finishes the swap.  Replaced buckets move to ``_previous`` in the
table's folder.  Only one merge at a time may write to a store.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from creditval.session import checkpoint_root
from creditval.sources.portfolio import latest_per_key
from creditval.sources.swap import NEXT, PREVIOUS, Files, new_name

PARTITION_COLUMN = "obs_month"
BUCKET_COLUMN = "bucket"
PARTS = (PARTITION_COLUMN, BUCKET_COLUMN)
KEYS = ("facility_id", "obs_date")
#: A new store gets so many buckets in all months together, for each part of a shuffle: one for every 60 parts.
MONTHS = 60


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table, or None when nothing is stored at ``path`` yet."""
    finish_swaps(spark, path)
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def finish_swaps(spark: SparkSession, path: str) -> None:
    """Put the buckets of every complete write in their place; writes that did not finish are left aside."""
    files = Files(spark, path)
    for write in files.folders(f"{path}/{NEXT}"):
        new = f"{path}/{NEXT}/{write}"
        if files.exists(f"{new}/_SUCCESS"):
            for month in files.folders(new):
                for bucket in files.folders(f"{new}/{month}"):
                    files.put_in_place(f"{new}/{month}/{bucket}", f"{path}/{month}/{bucket}", f"{path}/{PREVIOUS}/{write}/{month}/{bucket}")
            files.move(new, f"{path}/{PREVIOUS}/{write}/{NEXT}")


def _buckets(spark: SparkSession, path: str) -> int | None:
    """How many buckets the months of a store have, read from the name of one."""
    files = Files(spark, path)
    months = [m for m in files.folders(path) if m.startswith(f"{PARTITION_COLUMN}=")]
    return int(files.folders(f"{path}/{months[0]}")[0].rpartition("of")[2]) if months else None


def newest(df: DataFrame, order: Sequence[Column], keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per key: the first in ``order`` (pass descending columns)."""
    return latest_per_key(df, list(keys), list(order))


def merge_into_store(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    order: Sequence[Column],
    version: Sequence[str],
    date_col: str = "obs_date",
    keys: Sequence[str] = KEYS,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert ``updates`` into the table at ``path``; returns the stored table.

    ``updates`` must have the stored columns.  ``order`` ranks versions of a key, newest first, by the
    columns ``version``; rows equal in these are copies, of which the stored one stays.  A key keeps
    its month: ``keys`` hold ``date_col`` or determine it.  ``buckets`` sets the buckets of each month of a new
    store; by default they grow with the session's shuffle partitions.
    """
    checkpoint_root(spark)
    stored = read_store(spark, path)
    n = _buckets(spark, path) or buckets or -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // MONTHS)
    bucket = F.concat(F.pmod(F.xxhash64(keys[0]), F.lit(n)).cast("string"), F.lit(f"of{n}"))
    fresh = updates.withColumns({PARTITION_COLUMN: F.date_format(date_col, "yyyy-MM"), BUCKET_COLUMN: bucket})
    if stored is not None:
        fresh = _newer(stored, newest(fresh, order, keys), order, version, keys)
        place = F.concat_ws("/", *PARTS)
        touched = [r[0] for r in fresh.select(place).distinct().collect()]  # at most every bucket
        if not touched:
            return stored
        fresh = stored.where(place.isin(touched)).select(*fresh.columns).unionByName(fresh)
    # Keys lie within a bucket, so rows are dealt to the buckets once, for merging and writing.
    merged = latest_per_key(fresh.repartition(*PARTS), [*PARTS, *keys], list(order))
    merged.write.partitionBy(*PARTS).parquet(f"{path}/{NEXT}/{new_name()}")
    written = read_store(spark, path)
    return written if written is not None else merged  # no rows at all


def _newer(stored: DataFrame, incoming: DataFrame, order: Sequence[Column], version: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """The rows of ``incoming`` that are new or newer than what is stored."""
    incoming = incoming.checkpoint(eager=True)  # read twice; may be a long plan
    months = [r[0] for r in incoming.select(PARTITION_COLUMN).distinct().collect()]
    near = F.col(PARTITION_COLUMN).isin([m for m in months if m is not None])
    if None in months:  # rows without a date have a partition of their own
        near |= F.col(PARTITION_COLUMN).isNull()
    read = {*keys, *version}
    known = stored.where(near).select(*[F.col(f.name) if f.name in read else F.lit(None).cast(f.dataType).alias(f.name) for f in incoming.schema])
    both = known.withColumn("_stored", F.lit(True)).unionByName(incoming.withColumn("_stored", F.lit(False)))
    return newest(both, [*order, F.col("_stored").desc()], keys).where(~F.col("_stored")).drop("_stored").checkpoint(eager=True)
