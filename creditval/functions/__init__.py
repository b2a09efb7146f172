"""Column expressions shared by the operators (all JVM-side built-ins)."""

from creditval.functions.grading import rag_status, rag_to_severity
from creditval.functions.labels import cohort_quarter, normalize_text, nan_to_null
from creditval.functions.stats import pearson, pct, safe_ratio

__all__ = [
    "cohort_quarter",
    "nan_to_null",
    "normalize_text",
    "pct",
    "pearson",
    "rag_status",
    "rag_to_severity",
    "safe_ratio",
]
