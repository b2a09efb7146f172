"""Structured Streaming jobs: the validation base and monitors kept up to date.

Each job reads a table as a file stream and handles every micro-batch with
``foreachBatch``:

1. the batch is upserted into a stored table partitioned by month (only the
   months it touches are rewritten); the upsert keeps the newest version per
   key, so re-applying a batch after a restart changes nothing;
2. the monitor groups the batch touched (observation quarters, load days,
   decision months) are recomputed from those stored partitions and merged
   into a small monitor table, which each update replaces.

Progress is checkpointed by the stream in ``<run>/checkpoint``; stopping and
restarting from it resumes with the next unprocessed files.  The final
monitor equals the batch computation over the whole table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditval.config import DEFAULT_THRESHOLDS, Thresholds
from creditval.functions.labels import cohort_quarter, nan_to_null, normalize_text, utc_date
from creditval.operators import lgd, stability
from creditval.sources.store import PARTS, PARTITION_COLUMN, merge_into_store
from creditval.sources.swap import Files, replace_table

PORTFOLIO_KEYS = ("facility_id", "obs_date")


def read_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table of the data folder as a file stream, with the table's schema.

    A table stored as one file is streamed from its folder with a file-name
    filter; a table stored as a folder of files is streamed from that folder.
    """
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{table}.parquet").parquet(data_dir)
    return reader.parquet(path)


def run_stream(source: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True):
    """Run ``handle`` on each micro-batch of ``source``; waits for the end when
    ``available_now`` (process what is there, then stop)."""
    writer = source.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _replace_small(spark: SparkSession, path: str, fresh: DataFrame, keys: Sequence[str], replace_all: bool = False,
                   drop_keys: DataFrame | None = None) -> None:
    """Merge ``fresh`` rows into a small monitor table, replacing rows with the
    same keys (or every row when ``replace_all``); rows whose keys are in
    ``drop_keys`` are removed even when ``fresh`` has no row for them."""
    old = read_monitor(spark, path)
    if old is None or replace_all:
        merged = fresh
    else:
        gone = fresh.select(*keys)
        if drop_keys is not None:
            gone = gone.unionByName(drop_keys.select(*keys))
        merged = old.join(gone.distinct(), list(keys), "left_anti").unionByName(fresh)
    replace_table(merged.coalesce(1), path)  # a row per period


def read_monitor(spark: SparkSession, path: str) -> DataFrame | None:
    """The current monitor table, or None before the first update."""
    return spark.read.parquet(path) if Files(spark, path).exists(path) else None


# ---------------------------------------------------------------- validation base


def latest_loaded(order_col: str = "loaded_at") -> tuple[list[Column], list[str]]:
    """The order of versions by load time, and the column it needs."""
    return [F.col(order_col).desc()], [order_col]


def ingest_batch(spark: SparkSession, store: str) -> Callable[[DataFrame, int], None]:
    """Upsert a batch of delivered portfolio rows into the stored base."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_into_store(spark, store, batch, *latest_loaded())

    return handle


def stream_base(spark: SparkSession, store: str) -> DataFrame:
    """The stored base without its partition columns."""
    return spark.read.parquet(store).drop(*PARTS)


# ---------------------------------------------------------------- calibration per quarter


def _quarter_months(quarters: list[str]) -> list[str]:
    months = []
    for q in quarters:
        year, n = q.split("Q")
        months += [f"{year}-{m:02d}" for m in range(3 * int(n) - 2, 3 * int(n) + 1)]
    return months


def calibration_by_quarter(current: DataFrame) -> DataFrame:
    """Rows, labelled rows, mean PD and observed default rate per quarter."""
    cur = nan_to_null(current)
    return cur.groupBy(cohort_quarter("obs_date").alias("cohort_quarter")).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.count("default_12m").alias("n_labelled"),
        F.avg("predicted_pd").alias("avg_pd"),
        F.avg("default_12m").cast("double").alias("observed_dr"),
    )


def calibration_batch(spark: SparkSession, store: str, monitor: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        slim = batch.select(*PORTFOLIO_KEYS, "loaded_at", "predicted_pd", "default_12m")
        quarters = [r[0] for r in slim.select(cohort_quarter("obs_date")).distinct().collect() if r[0]]
        if not quarters:
            return
        base = merge_into_store(spark, store, slim, *latest_loaded())
        touched = base.where(F.col(PARTITION_COLUMN).isin(_quarter_months(quarters)))
        _replace_small(spark, monitor, calibration_by_quarter(touched), ["cohort_quarter"])

    return handle


# ---------------------------------------------------------------- LGD per observation year


def lgd_batch(spark: SparkSession, store: str, monitor: str) -> Callable[[DataFrame, int], None]:
    """Upsert the batch, then recompute predicted against realized LGD for the
    observation years it touches (defaults with a realized LGD only)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        slim = batch.select(*PORTFOLIO_KEYS, "loaded_at", "default_12m", "predicted_lgd", "realized_lgd")
        years = [r[0] for r in slim.select(F.year("obs_date")).distinct().collect() if r[0] is not None]
        if not years:
            return
        base = merge_into_store(spark, store, slim, *latest_loaded())
        months = [f"{y}-{m:02d}" for y in years for m in range(1, 13)]
        touched = nan_to_null(base.where(F.col(PARTITION_COLUMN).isin(months)).drop(*PARTS))
        fresh = lgd.lgd_by_year(lgd.lgd_population(touched))
        # A year whose defaults all lost their realized LGD drops out.
        stale = spark.createDataFrame([(int(y),) for y in years], "year int")
        _replace_small(spark, monitor, fresh, ["year"], drop_keys=stale)

    return handle


# ---------------------------------------------------------------- PSI per quarter


def psi_batch(spark: SparkSession, store: str, monitor: str, base_year: int = 2021,
              thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Callable[[DataFrame, int], None]:
    """Keep the base year's bins and the row counts of every quarter in them beside the monitor.

    A batch counts only the quarters it touches anew, in the kept bins.  One that touches the base year moves
    the bins themselves, so then every quarter is counted.
    """
    bins, counts = f"{monitor}_bins", f"{monitor}_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        slim = batch.select(*PORTFOLIO_KEYS, "loaded_at", "predicted_pd")
        months = [r[0] for r in slim.select(F.date_format("obs_date", "yyyy-MM")).distinct().collect() if r[0]]
        if not months:
            return
        stored = merge_into_store(spark, store, slim, *latest_loaded())
        years = {m: int(m.split("-")[0]) for m in months if m[:4].isdigit()}
        quarters = sorted({cohort_quarter_of_month(m) for m, year in years.items() if year > base_year})
        all_anew = base_year in years.values() or read_monitor(spark, bins) is None
        if not all_anew:
            if not quarters:
                return  # older than the base year
            stored = stored.where(F.col(PARTITION_COLUMN).isin(_quarter_months(quarters)))
        split = stability.period_split(nan_to_null(stored.drop(*PARTS)), base_year=base_year, period=stability.quarter_period)
        if all_anew:
            replace_table(stability.base_bins(split).coalesce(1), bins)
        _replace_small(spark, counts, stability.count_in_bins(split, read_monitor(spark, bins)), ["period"], replace_all=all_anew)
        replace_table(stability.summary_of_counts(read_monitor(spark, counts), thresholds=thresholds).coalesce(1), monitor)

    return handle


def cohort_quarter_of_month(month: str) -> str:
    year, m = month.split("-")
    return f"{year}Q{(int(m) - 1) // 3 + 1}"


# ---------------------------------------------------------------- data quality per load day


def dq_batch(spark: SparkSession, run_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Callable[[DataFrame, int], None]:
    """Per-batch row counts by load day, stored under the batch id so that a
    replayed batch replaces its own counts; first load times per key are
    kept with a min-upsert."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        pd_ = F.col("predicted_pd")
        missing = pd_.isNull() | F.isnan(pd_)
        counts = batch.groupBy(utc_date("loaded_at").alias("load_date")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(missing).alias("n_missing_pd"),
            F.count_if(~missing & ((pd_ < thresholds.pd_floor) | (pd_ > thresholds.pd_cap))).alias("n_out_of_range_pd"),
        ).withColumn("batch_id", F.lit(batch_id))
        (
            counts.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id").parquet(f"{run_dir}/batch_counts")
        )
        firsts = batch.select(*PORTFOLIO_KEYS, F.col("loaded_at").alias("first_loaded_at"))
        merge_into_store(spark, f"{run_dir}/first_seen", firsts, [F.col("first_loaded_at").asc()], ["first_loaded_at"])

    return handle


def dq_monitor_table(spark: SparkSession, run_dir: str) -> DataFrame:
    counts = spark.read.parquet(f"{run_dir}/batch_counts").groupBy("load_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_missing_pd").alias("n_missing_pd"),
        F.sum("n_out_of_range_pd").alias("n_out_of_range_pd"),
    )
    new_keys = spark.read.parquet(f"{run_dir}/first_seen").groupBy(utc_date("first_loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("n_new_keys")
    )
    out = counts.join(new_keys, "load_date", "left")
    return out.select(
        "load_date",
        F.col("n_rows").cast("long"),
        F.col("n_missing_pd").cast("long"),
        F.col("n_out_of_range_pd").cast("long"),
        F.coalesce(F.col("n_new_keys"), F.lit(0)).cast("long").alias("n_new_keys"),
    )


# ---------------------------------------------------------------- override decisions per month


def override_monthly(log: DataFrame) -> DataFrame:
    """Decisions, distinct pairs and mean PDs per decision month and decision."""
    return log.groupBy(
        F.trunc(utc_date("decided_at"), "month").alias("decision_month"), normalize_text("decision").alias("decision")
    ).agg(
        F.count(F.lit(1)).alias("n_decisions"),
        F.count_distinct("facility_id", "obs_date").alias("n_pairs"),
        F.avg("pd_model").alias("avg_pd_model"),
        F.avg("pd_final").alias("avg_pd_final"),
    )


def override_batch(spark: SparkSession, store: str, monitor: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        months = [r[0] for r in batch.select(F.date_format(utc_date("decided_at"), "yyyy-MM")).distinct().collect() if r[0]]
        if not months:
            return
        stored = merge_into_store(spark, store, batch, [F.col("decided_at").desc()], ["decided_at"], date_col="decided_at",
                                  keys=("override_id",))
        touched = stored.where(F.col(PARTITION_COLUMN).isin(months))
        _replace_small(spark, monitor, override_monthly(touched), ["decision_month", "decision"])

    return handle
