"""Tables that are replaced or extended in place, and the stored table that takes updates in buckets."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from creditval.sources.sinks import SKIPPED, WRITTEN, export_table, write_table
from creditval.sources.store import merge_into_store, read_store
from creditval.sources.swap import NEXT, PREVIOUS, append_table, replace_table


def numbers(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "x int")


def read(spark, folder):
    return sorted(r.x for r in spark.read.parquet(folder).collect())


def test_a_plain_read_gives_the_newest_rows(spark):
    parent = tempfile.mkdtemp(prefix="replaced-")
    folder = f"{parent}/table"
    replace_table(numbers(spark, 1, 2), folder)
    append_table(numbers(spark, 3), folder)
    assert read(spark, folder) == [1, 2, 3] and spark.read.parquet(folder).columns == ["x"]
    replace_table(spark.read.parquet(folder).where("x > 1"), folder)  # may read what it replaces
    assert read(spark, folder) == [2, 3]
    (before,) = os.listdir(f"{parent}/{PREVIOUS}")
    assert read(spark, f"{parent}/{PREVIOUS}/{before}") == [1, 2, 3]


def test_append_starts_a_table(spark):
    folder = f"{tempfile.mkdtemp(prefix='appended-')}/table"
    append_table(numbers(spark, 1), folder)
    append_table(numbers(spark, 1), folder)
    assert read(spark, folder) == [1, 1]


def test_other_content_is_not_replaced(spark):
    folder = f"{tempfile.mkdtemp(prefix='other-')}/t"
    write_table(numbers(spark, 1), folder)
    with pytest.raises(FileExistsError):
        replace_table(numbers(spark, 2), folder)
    assert read(spark, folder) == [1]


def test_export_skips_absent_and_empty_tables(spark):
    folder = f"{tempfile.mkdtemp(prefix='export-')}/t"
    assert export_table(None, folder).status == SKIPPED
    assert export_table(numbers(spark), folder).status == SKIPPED
    assert not os.path.exists(folder)
    for values in ((1, 2), (5,)):
        res = export_table(numbers(spark, *values), folder)
        assert (res.status, res.n_rows) == (WRITTEN, len(values)) and read(spark, folder) == list(values)
    assert export_table(numbers(spark), folder).status == SKIPPED and read(spark, folder) == [5]


def test_write_table_refuses_an_existing_path(spark):
    path = f"{tempfile.mkdtemp(prefix='write-')}/t"
    write_table(numbers(spark, 1), path)
    with pytest.raises(Exception, match="(?i)already.exists"):
        write_table(numbers(spark, 2), path)
    assert read(spark, path) == [1]


def stored_files(store: str) -> set:
    return {os.path.join(d, f) for d, _, names in os.walk(store) for f in names if f.endswith(".parquet") and f"/{PREVIOUS}/" not in f"{d}/"}


def loans(spark, ids, month, version):
    return spark.createDataFrame([(i, version) for i in ids], "facility_id long, v int").withColumn("obs_date", F.lit(month).cast("date"))


def merge(spark, store, updates):
    return merge_into_store(spark, store, updates, [F.col("v").desc()], ["v"], buckets=4)


def test_only_touched_buckets_have_new_files(spark):
    store = f"{tempfile.mkdtemp(prefix='store-')}/base"
    merge(spark, store, loans(spark, range(40), "2024-01-31", 1).unionByName(loans(spark, range(40), "2024-02-29", 1)))
    before = stored_files(store)
    assert len(before) == 8
    merged = merge(spark, store, loans(spark, [7], "2024-01-31", 2).unionByName(loans(spark, [8], "2024-02-29", 0)))
    assert len(before - stored_files(store)) == len(stored_files(store) - before) == 1
    assert merged.count() == 80 and [(r.facility_id, str(r.obs_date)) for r in merged.where("v = 2").collect()] == [(7, "2024-01-31")]
    after = stored_files(store)
    assert merge(spark, store, loans(spark, [7], "2024-01-31", 2)).count() == 80 and stored_files(store) == after


def test_a_stopped_swap_is_finished(spark):
    """A run that ends after its write, with one bucket moved away, leaves the rest to the next reader."""
    store = f"{tempfile.mkdtemp(prefix='store-')}/base"
    merge(spark, store, loans(spark, range(40), "2024-01-31", 1))
    place = "obs_month=2024-01"
    bucket = sorted(os.listdir(f"{store}/{place}"))[0]
    waiting = f"{store}/{NEXT}/stopped"
    os.makedirs(f"{waiting}/{place}")
    os.rename(f"{store}/{place}/{bucket}", f"{waiting}/{place}/{bucket}")
    assert spark.read.parquet(store).count() < 40
    open(f"{waiting}/_SUCCESS", "w").close()
    assert read_store(spark, store).count() == 40
