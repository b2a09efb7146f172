"""Population stability of a score (PSI) or of an input characteristic (CSI).

Rows from the base year form the base population; each later period is a
comparison population.  Two binning modes:

* ``"base"`` (default): bins are the base population's quantile bins, and a
  comparison value goes to the first bin whose upper edge (largest base
  value in it) is at least the value, else to the last bin.  This measures
  drift.
* ``"independent"``: every population is cut by its own quantiles and bins
  are matched by number.  Each side then holds about 10% per bin, so the
  index stays near 0 whatever the drift; it is kept to reproduce the
  original method.

NULL values form one bin on both sides.  Shares divide by all rows of the
population, NULLs included; a bin missing on one side gets a share of
0.0001 there, without renormalising.  ``psi_component = (c - b) * ln(c / b)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditval.config import DEFAULT_THRESHOLDS, Thresholds
from creditval.functions.grading import LOWER, rag_status
from creditval.functions.labels import cohort_quarter
from creditval.operators.ranking import (
    assign_bins,
    bin_edges,
    binned_histogram,
    cumulative_counts,
    null_safe_join,
    quantile_bin,
)
from creditval.session import checkpoint_root

BASE = "base"
COMPARISON = "comparison"
INSUFFICIENT = "Insufficient base data"
INTERPRETATIONS = {"GREEN": "Stable", "AMBER": "Some shift detected", "RED": "Significant population shift"}


def year_period(date_col: str) -> Column:
    return F.year(date_col).cast("string")


def quarter_period(date_col: str) -> Column:
    return cohort_quarter(date_col)


def period_split(
    df: DataFrame,
    date_col: str = "obs_date",
    base_year: int = 2021,
    period: Callable[[str], Column] = year_period,
) -> DataFrame:
    """Tag rows ``base`` (the base year) or ``comparison`` (later years).

    ``period`` labels a row's period (the year by default, or the quarter);
    rows before the base year or without a date drop out.
    """
    y = F.year(date_col)
    is_base = y == F.lit(base_year)
    return df.where(y >= F.lit(base_year)).withColumns(
        {
            "population": F.when(is_base, F.lit(BASE)).otherwise(F.lit(COMPARISON)),
            "period": F.when(is_base, F.lit(str(base_year))).otherwise(period(date_col)),
        }
    )


def base_bins(split: DataFrame, value_col: str = "predicted_pd", group_cols: Sequence[str] = (), k: int = 10) -> DataFrame:
    """Upper edges (``_edge``) of the base population's quantile bins (``_bin``)."""
    base = split.where(F.col("population") == BASE)
    return bin_edges(binned_histogram(base, value_col, k, group_cols), value_col, group_cols)


def count_in_bins(split: DataFrame, edges: DataFrame, value_col: str = "predicted_pd", group_cols: Sequence[str] = ()) -> DataFrame:
    """Row counts ``_n`` per (group, population, period, bin of ``edges``); NULL values in bin NULL."""
    keys = [*group_cols, "population", "period"]
    binned = assign_bins(split.select(*keys, value_col), value_col, edges, group_cols, out="_bin")
    return binned.groupBy(*keys, "_bin").agg(F.count(F.lit(1)).alias("_n"))


def bin_counts(split: DataFrame, value_col: str = "predicted_pd", group_cols: Sequence[str] = (), binning: str = "base",
               k: int = 10) -> DataFrame:
    """Row counts per (group, population, period, bin), computed once: all that the index needs."""
    checkpoint_root(split.sparkSession)
    if binning == "base":
        return count_in_bins(split, base_bins(split, value_col, group_cols, k), value_col, group_cols).checkpoint(eager=True)
    if binning == "independent":
        keys = [*group_cols, "population", "period"]
        hist = split.groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_n"))
        valued = hist.where(F.col(value_col).isNotNull())
        cum = cumulative_counts(valued, keys, value_col, ["_n"])
        binned = cum.withColumn("_bin", quantile_bin("_n_below", "_n", "_n_total", k))
        nulls = hist.where(F.col(value_col).isNull()).select(*keys, F.lit(None).cast("int").alias("_bin"), "_n")
        return binned.groupBy(*keys, "_bin").agg(F.sum("_n").alias("_n")).unionByName(nulls).checkpoint(eager=True)
    raise ValueError(f"unknown binning {binning!r}")


def _shares(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    from pyspark.sql import Window

    total = F.sum("_n").over(Window.partitionBy(*keys))
    return counts.withColumn("_share", F.col("_n") / total).withColumn("_pop_n", total)


def psi_detail(
    split: DataFrame,
    value_col: str = "predicted_pd",
    group_cols: Sequence[str] = (),
    binning: str = "base",
    k: int = 10,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Per (group, comparison period, bin): base and comparison shares and the
    PSI component.  No rows for a group whose base has fewer than
    ``min_psi_base`` rows.
    """
    return _components(bin_counts(split, value_col, group_cols, binning, k), group_cols, thresholds)


def _components(counts: DataFrame, group_cols: Sequence[str], thresholds: Thresholds) -> DataFrame:
    """The shares and PSI components that :func:`bin_counts` give."""
    g = list(group_cols)
    fill = F.lit(thresholds.empty_bin_share)
    counts = _shares(counts, [*g, "population", "period"])
    base = counts.where(F.col("population") == BASE).select(
        *g, F.col("_bin").alias("score_bin"), F.col("_share").alias("base_pct"), F.col("_pop_n").alias("_base_n")
    )
    comp = counts.where(F.col("population") == COMPARISON).select(
        *g, "period", F.col("_bin").alias("score_bin"), F.col("_share").alias("comp_pct")
    )
    periods = comp.select(*g, "period").distinct()
    cells = F.collect_list(F.struct("score_bin", "base_pct")).alias("_cells")
    base_bins = base.where(F.col("_base_n") >= thresholds.min_psi_base).groupBy(*g).agg(cells)
    periods = null_safe_join(periods, base_bins, g) if g else periods.withColumn("_cells", base_bins.scalar())
    periods = periods.where(F.size("_cells") > 0)
    grid = periods.select(*g, "period", F.inline("_cells"))
    comp_ok = null_safe_join(comp, periods.select(*g, "period"), [*g, "period"], "left_semi")
    keys = [*g, "period", "score_bin"]
    both = null_safe_join(grid, comp_ok, keys, "full")
    b = F.coalesce(F.col("base_pct"), fill)
    c = F.coalesce(F.col("comp_pct"), fill)
    return both.select(
        *g, "period", "score_bin", b.alias("base_pct"), c.alias("comp_pct"), ((c - b) * F.log(c / b)).alias("psi_component")
    )


def _grade(psi: Column, thresholds: Thresholds) -> Column:
    return rag_status(psi, thresholds.psi_green, thresholds.psi_amber, LOWER, digits=None)


def _interpretation(rag: Column) -> Column:
    expr = None
    for grade, text in INTERPRETATIONS.items():
        expr = F.when(rag == grade, F.lit(text)) if expr is None else expr.when(rag == grade, F.lit(text))
    return expr


def psi_summary(
    split: DataFrame,
    value_col: str = "predicted_pd",
    group_cols: Sequence[str] = (),
    binning: str = "base",
    k: int = 10,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Per (group, comparison period): PSI rounded to 4 places, grade and reading.

    A group whose base has fewer than ``min_psi_base`` rows gives the single
    row ``('N/A', NULL, 'N/A', 'Insufficient base data')``.  ``groups`` lists the
    distinct groups if some may have no row in ``split``; they get that row too.
    """
    return summary_of_counts(bin_counts(split, value_col, group_cols, binning, k), group_cols, thresholds, groups)


def summary_of_counts(counts: DataFrame, group_cols: Sequence[str] = (), thresholds: Thresholds = DEFAULT_THRESHOLDS,
                      groups: DataFrame | None = None) -> DataFrame:
    """:func:`psi_summary` of rows that :func:`bin_counts` has counted."""
    g = list(group_cols)
    detail = _components(counts, g, thresholds)
    s = detail.groupBy(*g, "period").agg(F.round(F.sum("psi_component"), 4).alias("psi"))
    s = s.withColumn("rag_status", _grade(F.col("psi"), thresholds))
    s = s.withColumn("interpretation", _interpretation(F.col("rag_status")))
    guard = F.struct(
        F.lit("N/A").alias("period"), F.lit(None).cast("double").alias("psi"),
        F.lit("N/A").alias("rag_status"), F.lit(INSUFFICIENT).alias("interpretation"),
    )
    base_n = F.sum(F.when(F.col("population") == BASE, F.col("_n")).otherwise(0)).alias("_base_n")
    if g:
        sizes = counts.groupBy(*g).agg(base_n)
        if groups is not None:
            sizes = null_safe_join(groups, sizes, g, "left").fillna(0, ["_base_n"])
        short = sizes.where(F.col("_base_n") < thresholds.min_psi_base).select(*g, F.inline(F.array(guard)))
        return s.unionByName(short)
    if (counts.agg(base_n).first()["_base_n"] or 0) < thresholds.min_psi_base:
        return counts.sparkSession.range(1).select(F.inline(F.array(guard)))
    return s
