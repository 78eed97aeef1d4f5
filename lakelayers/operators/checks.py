"""Data-quality gates.

Each gate has two forms: one that raises ``ValueError`` (the pipeline stops at
the first failure) and one that returns the violation count for a report.
Column checks look at the schema only and run no Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    have = set(df.columns)
    return [c for c in required if c not in have]


def require_columns(df: DataFrame, required: Iterable[str], what: str = "input") -> None:
    """Fail naming every required column the table lacks."""
    missing = missing_columns(df, required)
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")


def fail_on_null(c: str, message: str):
    """A column expression that fails the running job when ``c`` is null.

    Evaluated inside the plan, so the check costs no extra pass over the data.
    """
    return F.when(F.col(c).isNull(), F.raise_error(F.lit(message))).otherwise(F.col(c))
