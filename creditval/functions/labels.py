"""Labels and clean-ups applied to portfolio columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cohort_quarter(date: Column | str) -> Column:
    """Calendar quarter of a date as text, such as ``2021Q3``."""
    d = _col(date)
    return F.concat(
        F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("Q"), F.quarter(d).cast("string")
    )


def normalize_text(c: Column | str) -> Column:
    """Trim and upper-case a text value; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(_col(c)) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double and float column."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            exprs.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)
