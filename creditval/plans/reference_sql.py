"""Reference SQL of the batch jobs, one ``.sql`` file per job in ``sql/``.

Each file states a job's result as plain SQL over views named after the
input tables (``loan_portfolio``, ``portfolio_extract``, ``override_log``),
written independently of the Spark code: AUC by brute-force pair counting,
bins and quartiles from row numbers.  The tests run it on DuckDB and compare
its rows with the job's.
"""

from __future__ import annotations

from importlib import resources

_PACKAGE = "creditval.plans"


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(_PACKAGE).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return resources.files(_PACKAGE).joinpath("sql", f"{name}.sql").read_text()
