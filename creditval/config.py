"""Column roles, thresholds and table schemas of a credit-risk back-test.

Every operator takes plain column names; a portfolio with other names can be
validated by passing its own :class:`Columns` to a validation run.  :class:`Thresholds`
holds the grading limits; the defaults are the ones the validation policy
configures.
"""

from __future__ import annotations

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class Columns:
    """Binds portfolio columns to the roles the back-tests need."""

    facility_id: str = "facility_id"
    customer_id: str = "customer_id"
    obs_date: str = "obs_date"
    cohort: str = "cohort_quarter"
    segment: str = "segment"
    industry: str = "industry"
    region: str = "region"
    rating_grade: str = "rating_grade"
    pd: str = "predicted_pd"
    default: str = "default_12m"
    lgd_predicted: str = "predicted_lgd"
    lgd_realized: str = "realized_lgd"
    recovery_months: str = "recovery_months"
    limit: str = "credit_limit"
    drawn: str = "current_drawn"
    ccf_predicted: str = "predicted_ccf"
    ead_at_default: str = "ead_realized"
    loaded_at: str = "loaded_at"

    @property
    def keys(self) -> tuple[str, str]:
        """Natural key of a portfolio observation."""
        return (self.facility_id, self.obs_date)

    @property
    def other_names(self) -> dict[str, str]:
        """The columns that are not named as by default, by their default name."""
        return {f.default: getattr(self, f.name) for f in fields(self) if getattr(self, f.name) != f.default}


@dataclass(frozen=True)
class Thresholds:
    """Grading limits.  Bounds are inclusive; rates are fractions."""

    auc_green: float = 0.70
    auc_amber: float = 0.60
    gini_floor: float = 0.40
    pd_bias_green: float = 0.01
    pd_bias_amber: float = 0.02
    psi_green: float = 0.10
    psi_amber: float = 0.25
    lgd_bias_green: float = 0.05
    lgd_bias_amber: float = 0.10
    lgd_mape_max: float = 0.20
    ccf_bias_green: float = 0.05
    ccf_bias_amber: float = 0.10
    ccf_floor: float = 0.0
    ccf_cap: float = 1.5
    calibration_slope_min: float = 0.8
    calibration_slope_max: float = 1.2
    calibration_intercept_max: float = 0.02
    hl_significance: float = 0.05
    n_bins: int = 10
    empty_bin_share: float = 0.0001
    min_records: int = 1000
    min_psi_base: int = 100
    pd_floor: float = 0.0003
    pd_cap: float = 1.0
    iqr_multiplier: float = 3.0
    missing_fail_pct: float = 5.0
    missing_warn_pct: float = 1.0
    missing_red_pct: float = 20.0
    duplicate_fail_pct: float = 1.0
    duplicate_high_pct: float = 5.0
    outlier_warn_pct: float = 2.0


DEFAULT_COLUMNS = Columns()
DEFAULT_THRESHOLDS = Thresholds()

# Portfolio fields bound to validation roles, with their types, in table order.
PORTFOLIO_FIELDS: tuple[tuple[str, str], ...] = (
    ("facility_id", "bigint"),
    ("customer_id", "bigint"),
    ("obs_date", "date"),
    ("cohort_quarter", "string"),
    ("segment", "string"),
    ("industry", "string"),
    ("region", "string"),
    ("rating_grade", "int"),
    ("predicted_pd", "double"),
    ("default_12m", "int"),
    ("predicted_lgd", "double"),
    ("realized_lgd", "double"),
    ("recovery_months", "int"),
    ("credit_limit", "double"),
    ("current_drawn", "double"),
    ("predicted_ccf", "double"),
    ("ead_realized", "double"),
)

# Load metadata carried by the delivered portfolio after the role-bound fields.
LOAD_FIELDS: tuple[tuple[str, str], ...] = (
    ("loaded_at", "timestamp"),
    ("source_file", "string"),
    ("analyst_note", "string"),
)

TEXT_DIMENSIONS: tuple[str, ...] = ("segment", "industry", "region")

# Numeric and date columns profiled for missing values.
MISSING_VALUE_COLUMNS: tuple[str, ...] = (
    "facility_id", "customer_id", "obs_date", "rating_grade", "predicted_pd",
    "default_12m", "predicted_lgd", "realized_lgd", "recovery_months",
    "credit_limit", "current_drawn", "predicted_ccf", "ead_realized", "loaded_at",
)

# Numeric measure columns profiled for quartiles.
MEASURE_COLUMNS: tuple[str, ...] = (
    "rating_grade", "predicted_pd", "default_12m", "predicted_lgd", "realized_lgd",
    "recovery_months", "credit_limit", "current_drawn", "predicted_ccf", "ead_realized",
)

# Loss, recovery and exposure columns that are only required on defaulted rows.
DEFAULT_ONLY_COLUMNS: tuple[str, ...] = (
    "predicted_lgd", "realized_lgd", "recovery_months", "ead_realized",
)

# Segmentation columns for the by-dimension views.
DIMENSIONS: tuple[str, ...] = ("segment", "industry", "region", "rating_grade")


@dataclass(frozen=True)
class StressScenario:
    name: str
    haircut: float


# Recovery-haircut scenarios of the LGD stress test.
LGD_STRESS_SCENARIOS: tuple[StressScenario, ...] = (
    StressScenario("Base Case", 0.0),
    StressScenario("10% Recovery Haircut", 0.1),
    StressScenario("20% Recovery Haircut", 0.2),
    StressScenario("30% Severe Haircut", 0.3),
)

# Upper bounds of the recovery-period buckets, in months, and their labels.
RECOVERY_BUCKETS: tuple[tuple[int, str], ...] = (
    (12, "0-12 months"),
    (24, "13-24 months"),
    (36, "25-36 months"),
)
RECOVERY_BUCKET_OVER = "36+ months"
RECOVERY_BUCKET_UNKNOWN = "Unknown"
