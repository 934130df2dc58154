"""Shared measure definitions that keep dashboard reports consistent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero and negative salaries are placeholders, so treat them as null.
VALID_SALARY = "IF(salary > 0, salary, NULL)"

_MEASURE_EXPRS = {
    "open_jobs": "count(*)",
    "new_jobs": "count_if(is_new)",
    "companies": "count(DISTINCT company)",
    "locations": "count(DISTINCT location)",
    "with_salary": f"count({VALID_SALARY})",
    "salary_sum": f"sum({VALID_SALARY})",
    # Summing decimals is exact, so the mean does not depend on how rows are partitioned.
    "avg_salary": f"try_divide(CAST(sum({VALID_SALARY}) AS DOUBLE), count({VALID_SALARY}))",
    "min_salary": f"min({VALID_SALARY})",
    "max_salary": f"max({VALID_SALARY})",
}

SALARY_RANGE = ("avg_salary", "min_salary", "max_salary")


def build_measures(*names: str) -> dict[str, Column]:
    """Return the aggregate expressions for the named job measures, in the given order."""
    return {name: F.expr(_MEASURE_EXPRS[name]) for name in names}
