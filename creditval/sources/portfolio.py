"""Reading the loan portfolio and deriving its current, deduplicated version.

A delivered portfolio holds one row per facility, observation date and load:
restatements repeat a key with a later ``loaded_at`` and files loaded twice
repeat whole rows.  The back-tests run on the *current portfolio*, the latest
version of each key, which :func:`current_portfolio` computes with one
partially-aggregated shuffle on the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditval.config import Columns, LOAD_FIELDS, PORTFOLIO_FIELDS, TEXT_DIMENSIONS
from creditval.functions.labels import cohort_quarter, nan_to_null, normalize_text

PORTFOLIO_TABLE = "loan_portfolio"
EXTRACT_TABLE = "portfolio_extract"
OVERRIDE_TABLE = "override_log"


def table_path(data_dir: str, table: str) -> str:
    """Path of a named table in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered portfolio, as it is."""
    return read_table(spark, data_dir, PORTFOLIO_TABLE)


def bind_columns(df: DataFrame, columns: Columns) -> DataFrame:
    """Give the columns of a portfolio the names that the jobs use.

    A column that has such a name without being bound to it is dropped.
    """
    names = {getattr(columns, f.name): f.default for f in fields(columns)}
    unbound = [c for c in df.columns if c in names.values() and c not in names]
    return df.drop(*unbound).withColumnsRenamed(names)


def scan_portfolio(df: DataFrame, with_load_fields: bool = False) -> DataFrame:
    """Bind the role fields with fixed types and turn NaN into NULL.

    One row per input row; values are otherwise copied unchanged (text is not
    trimmed here).  ``with_load_fields`` keeps ``loaded_at``, ``source_file``
    and ``analyst_note`` as well.
    """
    fields = PORTFOLIO_FIELDS + (LOAD_FIELDS if with_load_fields else ())
    return nan_to_null(df.select(*[F.col(n).cast(t).alias(n) for n, t in fields]))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Per key, the first row in ``order`` (give descending columns for latest).

    ``row_number() = 1`` over the key is planned as a window group limit on
    both sides of the shuffle, so a key repeated many times (a hot restated
    facility, a file loaded twice) is cut to one row per map task before it is
    shuffled.  Add tie-breaking columns to ``order`` when ties are not copies.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_portfolio(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = ("facility_id", "obs_date"),
    loaded_at: str = "loaded_at",
) -> DataFrame:
    """Latest version per (facility_id, obs_date), NaN read as NULL.

    ``columns`` lists the columns the caller needs besides the key; the
    others are pruned before the shuffle.  Rows equal in key and
    ``loaded_at`` are copies, so repeats count once.
    """
    wanted = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    pruned = df.select(*keys, *[c for c in dict.fromkeys([loaded_at, *wanted]) if c not in keys])
    latest = latest_per_key(pruned, keys, [F.col(loaded_at).desc()])
    return nan_to_null(latest.select(*keys, *wanted))


def normalize_dimensions(df: DataFrame, columns: Sequence[str] = TEXT_DIMENSIONS) -> DataFrame:
    """Trim and upper-case the text dimensions that are present."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: normalize_text(c) for c in present}) if present else df


def date_filter(df: DataFrame, cutoff: str = "2020-01-01", date_col: str = "obs_date") -> DataFrame:
    """Rows observed on or after ``cutoff``; pushed down to the Parquet scan."""
    return df.where(F.col(date_col) >= F.lit(cutoff).cast("date"))


def with_cohort_quarter(df: DataFrame, date_col: str = "obs_date", name: str = "cohort_quarter") -> DataFrame:
    """Recompute the quarter label from the observation date."""
    return df.withColumn(name, cohort_quarter(date_col))


def validation_base(df: DataFrame, cutoff: str = "2020-01-01") -> DataFrame:
    """The deduplicated validation base from the delivered portfolio.

    Rows from ``cutoff`` on; per (facility_id, obs_date) the latest load; NaN
    read as NULL; segment, industry and region trimmed and upper-cased;
    cohort_quarter recomputed.  Nothing else is corrected: invalid PDs, open
    outcomes and odd exposures stay for the quality checks to report.
    """
    all_cols = [n for n, _ in PORTFOLIO_FIELDS + LOAD_FIELDS]
    typed = df.select(*[F.col(n).cast(t).alias(n) for n, t in PORTFOLIO_FIELDS + LOAD_FIELDS])
    cur = current_portfolio(date_filter(typed, cutoff), [c for c in all_cols if c not in ("facility_id", "obs_date")])
    cur = with_cohort_quarter(normalize_dimensions(cur))
    return cur.select(*all_cols)
