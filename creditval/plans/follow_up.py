"""What becomes of findings: their deadlines, and how they change from one validation to the next."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINDING_KEYS = ["module", "test_name", "segment"]


@dataclass(frozen=True)
class Deadline:
    """How urgent findings of a severity are, and the months until they are due; None if they have no due date."""

    level: str
    timeline: str
    months: int | None


#: By severity, from the most urgent on.
DEADLINES: dict[int, Deadline] = {
    1: Deadline("Critical", "Immediate", 0),
    2: Deadline("High", "3 months", 3),
    3: Deadline("Medium", "6 months", 6),
    4: Deadline("Low", "Next review", None),
    5: Deadline("Note", "Advisory", None),
}


def known_at(portfolio: DataFrame, date: dt.date, loaded_at: str = "loaded_at") -> DataFrame:
    """The delivered rows that had been loaded by the end of ``date`` (UTC), as if no later row existed."""
    end = dt.datetime.combine(date + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return portfolio.where(F.col(loaded_at) < F.lit(end))


def remediation_plan(findings: DataFrame, as_of: dt.date) -> DataFrame:
    """Each finding with its severity level, timeline and due date, counted from ``as_of``."""
    def by_severity(value) -> F.Column:
        out = F.lit(None)
        for severity, deadline in DEADLINES.items():
            out = F.when(F.col("severity") == severity, value(deadline)).otherwise(out)
        return out

    due = by_severity(lambda d: F.lit(None).cast("date") if d.months is None else F.add_months(F.lit(as_of), d.months))
    return findings.select(
        "finding_id", *FINDING_KEYS, "severity", by_severity(lambda d: F.lit(d.level)).alias("severity_level"), "rag_status", "recommendation",
        by_severity(lambda d: F.lit(d.timeline)).alias("timeline"), due.alias("due_date"),
    )


def follow_up(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Findings of two runs side by side: ``NEW``, ``OPEN`` or ``RESOLVED``.

    A finding is the same in both if its module, test and segment are.
    """
    def side(findings: DataFrame, name: str) -> DataFrame:
        return findings.select(*FINDING_KEYS, F.col("metric_value").alias(f"{name}_value"), F.col("rag_status").alias(f"{name}_rag"), F.lit(True).alias(f"_{name}"))

    both = side(previous, "previous").join(side(current, "current"), FINDING_KEYS, "full")
    status = F.when(F.col("_previous").isNull(), "NEW").when(F.col("_current").isNull(), "RESOLVED").otherwise("OPEN")
    return both.select(*FINDING_KEYS, status.alias("status"), "previous_value", "current_value", "previous_rag", "current_rag")
