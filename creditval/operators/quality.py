"""Data-quality checks run on the portfolio as delivered, before any model check.

Each check is one aggregate over the table (counts fused into a single
``agg``), graded PASS / WARNING / FAIL.  :func:`dq_report` keeps the checks
that do not pass, in one table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creditval.config import DEFAULT_THRESHOLDS, MEASURE_COLUMNS, MISSING_VALUE_COLUMNS, Thresholds
from creditval.functions.stats import safe_ratio
from creditval.operators.ranking import exact_quantiles

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("variable", T.StringType()),
        T.StructField("result", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("records_affected", T.LongType()),
        T.StructField("pct_affected", T.DoubleType()),
    ]
)


def is_missing(df: DataFrame, column: str):
    """NULL, or NaN for a floating-point column."""
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def valid_value(df: DataFrame, column: str):
    """The value, or NULL when it is missing (NULL or NaN)."""
    return F.when(~is_missing(df, column), F.col(column))


def dq_record_summary(df: DataFrame, date_col: str = "obs_date", thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Rows, date range, distinct observation dates and the sample-size flag."""
    return df.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.min(date_col).alias("min_date"),
        F.max(date_col).alias("max_date"),
        F.count_distinct(date_col).alias("n_periods"),
    ).withColumn("sample_ok", F.col("n_records") >= F.lit(thresholds.min_records))


def _missing_grade(pct, thresholds: Thresholds):
    return (
        F.when(pct > thresholds.missing_fail_pct, "FAIL").when(pct > thresholds.missing_warn_pct, "WARNING").otherwise("PASS")
    )


def dq_missing_values(df: DataFrame, columns: Sequence[str] = MISSING_VALUE_COLUMNS,
                      thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Missing share per column (NULL or NaN), one fused aggregate."""
    present = [c for c in columns if c in df.columns]
    a = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(present)],
    )
    cells = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"_m{i}").alias("n_missing")) for i, c in enumerate(present)])
    long = a.select("_rows", F.inline(cells))
    pct = safe_ratio(F.col("n_missing") * 100.0, F.col("_rows"))
    return long.select("variable", "n_missing", pct.alias("pct_missing")).withColumn(
        "result", _missing_grade(F.col("pct_missing"), thresholds)
    )


def dq_missing_on_defaults(df: DataFrame, columns: Sequence[str], default_col: str = "default_12m",
                           thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Missing share of columns required on defaulted rows only."""
    defaulted = df.where(F.col(default_col) == 1)
    a = defaulted.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    cells = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(f"_m{i}").alias("n_missing")) for i, c in enumerate(columns)])
    long = a.select("n_rows", F.inline(cells))
    pct = safe_ratio(F.col("n_missing") * 100.0, F.col("n_rows"))
    out = long.select("variable", "n_rows", "n_missing", pct.alias("pct_missing"))
    return out.withColumn("result", _missing_grade(F.col("pct_missing"), thresholds))


def dq_duplicates(df: DataFrame, keys: Sequence[str] = ("facility_id", "obs_date"),
                  thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Rows that repeat a key; NULL keys equal each other.

    ``groupBy`` treats NULLs as one group (unlike ``count(distinct a, b)``),
    and its partial aggregation collapses a hot key before the shuffle.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    a = per_key.agg(F.sum("_c").alias("n_total"), F.count(F.lit(1)).alias("n_unique"))
    a = a.select(
        F.coalesce(F.col("n_total"), F.lit(0)).cast("long").alias("n_total"),
        F.col("n_unique").cast("long").alias("n_unique"),
    ).withColumn("n_dupes", F.col("n_total") - F.col("n_unique"))
    a = a.withColumn("dupe_pct", safe_ratio(F.col("n_dupes") * 100.0, F.col("n_total")))
    return a.withColumn(
        "result",
        F.when(F.col("n_dupes") == 0, "PASS").when(F.col("dupe_pct") > thresholds.duplicate_fail_pct, "FAIL").otherwise("WARNING"),
    )


def dq_quartiles(df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Exact first and third quartiles (averaged empirical definition).

    Columns are stacked into (variable, value) and ranked together, near
    their quartiles only.  A column without values gives NULL quartiles.
    """
    present = [c for c in columns if c in df.columns]
    cells = F.array(*[F.struct(F.lit(c).alias("variable"), valid_value(df, c).cast("double").alias("value")) for c in present])
    long = df.select(F.inline(cells))
    q = exact_quantiles(long, "variable", "value", [0.25, 0.75])
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(present)], "variable string, _order int")
    out = names.join(q, "variable", "left")
    return out.select("variable", F.col("q0").alias("q1"), F.col("q1").alias("q3"), "_order").orderBy("_order").drop("_order")


def dq_outliers(df: DataFrame, pd_col: str = "predicted_pd", multiplier: float | None = None,
                thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """PDs strictly outside ``q1 - m*IQR`` and ``q3 + m*IQR``; NULL is never an outlier."""
    m = thresholds.iqr_multiplier if multiplier is None else multiplier
    value = valid_value(df, pd_col).cast("double")
    long = df.select(F.lit(pd_col).alias("variable"), value.alias("value"))
    q = exact_quantiles(long, "variable", "value", [0.25, 0.75]).select(F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    fences = q.select(
        "q1", "q3",
        (F.col("q1") - F.lit(m) * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
        (F.col("q3") + F.lit(m) * (F.col("q3") - F.col("q1"))).alias("upper_fence"),
    ).first() or dict.fromkeys(("q1", "q3", "lower_fence", "upper_fence"))  # no valid value
    lo, hi = fences["lower_fence"], fences["upper_fence"]
    if lo is None:
        outside = F.lit(False)
    else:
        outside = (value < F.lit(lo)) | (value > F.lit(hi))
    a = df.agg(F.count(value).alias("n_valid"), F.count_if(value.isNotNull() & outside).alias("n_outliers"))
    pct = safe_ratio(F.col("n_outliers") * 100.0, F.col("n_valid"))
    out = a.select(
        F.lit(fences["q1"]).cast("double").alias("q1"),
        F.lit(fences["q3"]).cast("double").alias("q3"),
        F.lit(lo).cast("double").alias("lower_fence"),
        F.lit(hi).cast("double").alias("upper_fence"),
        "n_valid",
        "n_outliers",
        pct.alias("outlier_pct"),
    )
    return out.withColumn("result", F.when(F.col("outlier_pct") > thresholds.outlier_warn_pct, "WARNING").otherwise("PASS"))


def dq_range_checks(df: DataFrame, pd_col: str = "predicted_pd", thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """PDs below the floor or above the cap; NULL and NaN are not violations."""
    value = valid_value(df, pd_col)
    bad = (value < F.lit(thresholds.pd_floor)) | (value > F.lit(thresholds.pd_cap))
    a = df.agg(F.count(value).alias("n_checked"), F.count_if(value.isNotNull() & bad).alias("n_violations"))
    return a.withColumn("result", F.when(F.col("n_violations") > 0, "FAIL").otherwise("PASS"))


def _fmt_pct(c, digits: int):
    return F.format_string(f"%.{digits}f", F.round(c, digits))


def dq_report(
    missing: DataFrame,
    duplicates: DataFrame,
    outliers: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str] = ("facility_id", "obs_date"),
    multiplier: float = 3.0,
    pd_col: str = "predicted_pd",
) -> DataFrame:
    """The checks that do not pass, one row each.

    Missing values give one row per FAIL column; duplicates, outliers and the
    PD range one row each when they fire.
    """
    m = missing.where(F.col("result") == "FAIL").select(
        F.lit("Missing Values").alias("check_name"),
        F.col("variable"),
        F.col("result"),
        F.concat(F.lit("Missing rate "), _fmt_pct(F.col("pct_missing"), 1), F.lit(" % exceeds 5%")).alias("detail"),
        F.col("n_missing").cast("long").alias("records_affected"),
        F.col("pct_missing").alias("pct_affected"),
    )
    d = duplicates.where(F.col("n_dupes") > 0).select(
        F.lit("Duplicates").alias("check_name"),
        F.lit(" ".join(keys)).alias("variable"),
        F.col("result"),
        F.concat(F.col("n_dupes").cast("string"), F.lit(" duplicates found ("), _fmt_pct(F.col("dupe_pct"), 2), F.lit("%)")).alias("detail"),
        F.col("n_dupes").cast("long").alias("records_affected"),
        F.col("dupe_pct").alias("pct_affected"),
    )
    fmt_mult = f"{multiplier:g}"
    o = outliers.where(F.col("result") == "WARNING").select(
        F.lit("Outliers").alias("check_name"),
        F.lit(pd_col).alias("variable"),
        F.col("result"),
        F.concat(_fmt_pct(F.col("outlier_pct"), 2), F.lit(f"% outside {fmt_mult}xIQR")).alias("detail"),
        F.col("n_outliers").cast("long").alias("records_affected"),
        F.col("outlier_pct").alias("pct_affected"),
    )
    r = ranges.where(F.col("result") == "FAIL").select(
        F.lit("PD Range").alias("check_name"),
        F.lit(pd_col).alias("variable"),
        F.col("result"),
        F.concat(F.col("n_violations").cast("string"), F.lit(" values outside [0.03%, 100%]")).alias("detail"),
        F.col("n_violations").cast("long").alias("records_affected"),
        F.lit(None).cast("double").alias("pct_affected"),
    )
    return m.unionByName(d).unionByName(o).unionByName(r)
