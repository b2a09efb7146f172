"""Streaming jobs stopped part-way and restarted from their checkpoint give
the same tables as the batch computation over the whole input."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import duck, spark_vs_sql
from creditval.plans.jobs import ALL_FIELDS
from creditval.plans.reference_sql import reference_sql
from creditval.streaming import monitors as mon

CHUNKS = 4


def chunked_copy(src_dir: str, table: str, order: str) -> list:
    """The table split in ``order`` into CHUNKS parts, as (file name, arrow table) pairs."""
    t = pq.read_table(f"{src_dir}/{table}.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
    size = -(-t.num_rows // CHUNKS)
    return [(f"part-{i:02d}.parquet", t.slice(i * size, size)) for i in range(CHUNKS)]


def deliver(parts, folder: str, upto: int) -> None:
    os.makedirs(folder, exist_ok=True)
    for name, t in parts[:upto]:
        path = f"{folder}/{name}"
        if not os.path.exists(path):
            pq.write_table(t, path)


def run_in_two_parts(spark, src_dir, table, order, make_handler, run):
    data = tempfile.mkdtemp(prefix="stream-input-")
    folder = f"{data}/{table}.parquet"
    parts = chunked_copy(src_dir, table, order)
    handle = make_handler(run)
    # First run sees half of the delivery, then stops.
    deliver(parts, folder, CHUNKS // 2)
    mon.run_stream(mon.read_stream(spark, data, table, max_files_per_trigger=1), handle, f"{run}/checkpoint")
    # Restart from the same checkpoint after the rest has arrived.
    deliver(parts, folder, CHUNKS)
    mon.run_stream(mon.read_stream(spark, data, table, max_files_per_trigger=1), handle, f"{run}/checkpoint")
    return folder


@pytest.fixture
def run_dir():
    return tempfile.mkdtemp(prefix="stream-run-")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_calibration_monitor_survives_restart(spark, data_root, dataset, run_dir):
    src = f"{data_root}/{dataset}"
    run_in_two_parts(spark, src, "loan_portfolio", "loaded_at",
                     lambda r: mon.calibration_batch(spark, f"{r}/base", f"{r}/monitor"), run_dir)
    got = mon.read_monitor(spark, f"{run_dir}/monitor").select("cohort_quarter", "n_obs", "n_labelled", "avg_pd", "observed_dr")
    problems = spark_vs_sql(got, duck(src), reference_sql("stream_calibration_monitor"))
    assert not problems, problems


def test_ingest_survives_restart(spark, data_root, run_dir):
    src = f"{data_root}/odd"
    run_in_two_parts(spark, src, "loan_portfolio", "loaded_at", lambda r: mon.ingest_batch(spark, f"{r}/base"), run_dir)
    got = mon.stream_base(spark, f"{run_dir}/base")
    problems = spark_vs_sql(got.select(*ALL_FIELDS), duck(src), reference_sql("portfolio_stream_ingest"))
    assert not problems, problems


def test_psi_monitor_leaves_the_base_year_alone_until_it_changes(spark, run_dir):
    def batch(month, ids, pd):
        return spark.createDataFrame([(i, month, dt.datetime(2023, 1, 1), pd(i)) for i in ids],
                                     "facility_id bigint, obs_date date, loaded_at timestamp, predicted_pd double")

    handle = mon.psi_batch(spark, f"{run_dir}/base", f"{run_dir}/monitor")
    handle(batch(dt.date(2021, 6, 30), range(200), lambda i: i / 1000), 0)
    assert mon.read_monitor(spark, f"{run_dir}/monitor").count() == 0
    # Made up: rows that reach the stored base year behind the monitor's back.  Reading them would change its counts.
    stored = glob.glob(f"{run_dir}/base/obs_month=2021-06/*/*.parquet")[0]
    shutil.copy(stored, stored.replace("part-", "part-again-"))
    handle(batch(dt.date(2022, 2, 28), range(100), lambda i: i / 500), 1)
    counts = {r.period: r.n for r in spark.read.parquet(f"{run_dir}/monitor_counts").groupBy("period").agg(F.sum("_n").alias("n")).collect()}
    assert counts == {"2021": 200, "2022Q1": 100}
    assert [r.period for r in mon.read_monitor(spark, f"{run_dir}/monitor").collect()] == ["2022Q1"]
    # A later batch of the base year moves the bins: every quarter is counted anew.
    handle(batch(dt.date(2021, 7, 31), range(1000, 1300), lambda i: 0.9), 2)
    anew = spark.read.parquet(f"{run_dir}/monitor_counts").where("period = '2021'").agg(F.sum("_n")).first()[0]
    assert anew > 500


def test_dq_monitor_survives_restart_and_replayed_batch(spark, data_root, run_dir):
    src = f"{data_root}/odd"
    folder = run_in_two_parts(spark, src, "loan_portfolio", "loaded_at", lambda r: mon.dq_batch(spark, r), run_dir)
    problems = spark_vs_sql(mon.dq_monitor_table(spark, run_dir), duck(src), reference_sql("stream_dq_monitor"))
    assert not problems, problems
    # The first batch handled again under its id, as a retry after a failure
    # would, replaces its own counts instead of adding to them.
    mon.dq_batch(spark, run_dir)(spark.read.parquet(f"{folder}/part-00.parquet"), 0)
    problems = spark_vs_sql(mon.dq_monitor_table(spark, run_dir), duck(src), reference_sql("stream_dq_monitor"))
    assert not problems, problems


def test_override_monitor_survives_restart(spark, data_root, run_dir):
    src = f"{data_root}/odd"
    run_in_two_parts(spark, src, "override_log", "decided_at",
                     lambda r: mon.override_batch(spark, f"{r}/log", f"{r}/monitor"), run_dir)
    got = mon.read_monitor(spark, f"{run_dir}/monitor").select(
        "decision_month", "decision", "n_decisions", "n_pairs", "avg_pd_model", "avg_pd_final"
    )
    problems = spark_vs_sql(got, duck(src), reference_sql("stream_override_monitor"))
    assert not problems, problems
