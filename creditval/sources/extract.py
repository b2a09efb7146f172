"""Typing and validating the raw text delivery of newer portfolio observations.

Every field arrives as text.  Each field is parsed with Spark built-ins into
a typed value and a validity flag; a line is kept when every field is valid,
otherwise it is quarantined with the first failing column (in table order).
Repeated deliveries of a file (same file name and line number) are dropped
before validation, keeping the earliest receipt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditval.functions.labels import cohort_quarter
from creditval.sources.portfolio import latest_per_key

# Text fields in table order; validation reports the first that fails.
EXTRACT_FIELDS: tuple[str, ...] = (
    "facility_id", "customer_id", "obs_date", "segment", "industry", "region", "rating_grade",
    "predicted_pd", "default_12m", "predicted_lgd", "realized_lgd", "recovery_months",
    "credit_limit", "current_drawn", "predicted_ccf", "ead_realized",
)
TEXT_FIELDS = ("segment", "industry", "region")
DECIMAL_FIELDS = (
    "predicted_pd", "predicted_lgd", "realized_lgd", "credit_limit", "current_drawn", "predicted_ccf", "ead_realized",
)
# Texts that mean "no value", compared after trimming and upper-casing.
NULL_TOKENS = ("", "NULL", "N/A")
# Decimal text: optional sign, digits with optional thousands separators,
# optional fraction, optional trailing percent sign.
DECIMAL_PATTERN = r"^[+-]?(([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?|\.[0-9]+)%?$"
# Accepted date layouts and their Spark patterns.
DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy"),
    (r"^[0-9]{8}$", "yyyyMMdd"),
)
TYPED_COLUMNS = (
    "record_no", "facility_id", "customer_id", "obs_date", "cohort_quarter", "segment", "industry", "region",
    "rating_grade", "predicted_pd", "default_12m", "predicted_lgd", "realized_lgd", "recovery_months",
    "credit_limit", "current_drawn", "predicted_ccf", "ead_realized", "received_at",
)


def _clean(name: str) -> Column:
    """Trimmed text, NULL for the null tokens."""
    t = F.trim(F.col(name))
    return F.when(t.isNull() | F.upper(t).isin(*NULL_TOKENS), F.lit(None)).otherwise(t)


def _id(t: Column) -> tuple[Column, Column]:
    ok = t.isNotNull() & t.rlike(r"^[0-9]+$")
    return F.when(ok, t.try_cast("bigint")), ok & t.try_cast("bigint").isNotNull()


def _date(t: Column) -> tuple[Column, Column]:
    parsed = None
    for pattern, fmt in DATE_LAYOUTS:
        p = F.when(t.rlike(pattern), F.try_to_timestamp(t, F.lit(fmt)).cast("date"))
        parsed = p if parsed is None else F.coalesce(parsed, p)
    return parsed, t.isNotNull() & parsed.isNotNull()


def _decimal(t: Column) -> tuple[Column, Column]:
    well_formed = t.rlike(DECIMAL_PATTERN)
    digits = F.regexp_replace(F.regexp_replace(t, ",", ""), "%$", "")
    number = digits.try_cast("double")
    value = F.when(t.endswith("%"), number / 100.0).otherwise(number)
    ok = t.isNull() | (well_formed & number.isNotNull())
    return F.when(well_formed, value), ok


def _whole(t: Column) -> tuple[Column, Column]:
    value, ok = _decimal(t)
    whole = value.isNull() | (value == F.floor(value))
    number = F.when(whole, value).try_cast("int")
    return number, ok & whole & (value.isNull() | number.isNotNull())


def _grade(t: Column) -> tuple[Column, Column]:
    g = F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))
    ok = t.isNull() | g.between(1, 10)
    return F.when(ok, g), ok


def _flag(t: Column) -> tuple[Column, Column]:
    u = F.upper(t)
    value = F.when(u.isin("0", "N"), F.lit(0)).when(u.isin("1", "Y"), F.lit(1))
    ok = t.isNull() | u.isin("0", "N", "1", "Y", "UNKNOWN")
    return value.cast("int"), ok


def _text(t: Column) -> tuple[Column, Column]:
    return F.upper(t), F.lit(True)


PARSERS = {
    "facility_id": _id,
    "customer_id": _id,
    "obs_date": _date,
    "rating_grade": _grade,
    "default_12m": _flag,
    "recovery_months": _whole,
    **{f: _text for f in TEXT_FIELDS},
    **{f: _decimal for f in DECIMAL_FIELDS},
}


def first_deliveries(extract: DataFrame) -> DataFrame:
    """Drop repeated deliveries: per (file_name, line_no) the earliest receipt
    (ties: smallest record_no)."""
    return latest_per_key(extract, ["file_name", "line_no"], [F.col("received_at").asc(), F.col("record_no").asc()])


def validate_extract(extract: DataFrame) -> DataFrame:
    """Counted lines with typed fields and ``failing_column`` (NULL when valid)."""
    lines = first_deliveries(extract)
    cleaned = lines.select("record_no", "file_name", "line_no", "received_at",
                           *[_clean(f).alias(f) for f in EXTRACT_FIELDS])
    typed, flags = {}, {}
    for f in EXTRACT_FIELDS:
        typed[f], flags[f] = PARSERS[f](F.col(f))
    # A flag that evaluates to NULL (an unparseable value) counts as a failure.
    failing = F.coalesce(*[F.when(~F.coalesce(flags[f], F.lit(False)), F.lit(f)) for f in EXTRACT_FIELDS])
    return cleaned.select(
        "record_no", "file_name", "line_no", "received_at",
        *[typed[f].alias(f) for f in EXTRACT_FIELDS],
        failing.alias("failing_column"),
    ).withColumn("cohort_quarter", cohort_quarter("obs_date"))


def typed_rows(validated: DataFrame) -> DataFrame:
    """Lines whose every field is valid, as typed portfolio rows."""
    return validated.where(F.col("failing_column").isNull()).select(*TYPED_COLUMNS)


def quarantine(validated: DataFrame) -> DataFrame:
    """Rejected lines with where they came from and their first failing column."""
    return validated.where(F.col("failing_column").isNotNull()).select(
        "record_no", "file_name", "line_no", "failing_column"
    )


def quarantine_summary(validated: DataFrame) -> DataFrame:
    """Rejected lines per (file, first failing column) against the file's lines."""
    per_file = validated.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"))
    rejected = (
        validated.where(F.col("failing_column").isNotNull())
        .groupBy("file_name", "failing_column")
        .agg(F.count(F.lit(1)).alias("n_rejected"))
    )
    out = rejected.join(per_file, "file_name")
    return out.select(
        "file_name", "failing_column", "n_rejected", "n_lines",
        (F.col("n_rejected") * 100.0 / F.col("n_lines")).alias("reject_pct"),
    )
