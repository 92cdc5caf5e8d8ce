"""Letter-grade scale used to turn evaluation results into ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Score of each letter grade, best first. Grades are matched exactly: case, blanks and
# full-width signs make a grade unknown, and an unknown or null grade scores 0.
GRADE_SCALE: dict[str, float] = {
    "A+": 9.9,
    "A": 9.65,
    "A-": 9.25,
    "B+": 8.5,
    "B": 7.5,
    "B-": 6.5,
    "C+": 5.5,
    "C": 4.5,
    "C-": 3.5,
}

# Rating of a category an entity offers but was not graded in; 0 means "not offered".
PRESENCE_SCORE = 1.5


def grade_score(result: Column, scale: dict[str, float] | None = None) -> Column:
    """CASE expression mapping a grade string to its score; anything else gives 0.0."""
    scale = GRADE_SCALE if scale is None else scale
    expr = reduce(
        lambda acc, kv: acc.when(result == F.lit(kv[0]), F.lit(float(kv[1]))),
        list(scale.items())[1:],
        F.when(result == F.lit(next(iter(scale))), F.lit(float(next(iter(scale.values()))))),
    )
    return expr.otherwise(F.lit(0.0))


def is_scale_grade(result: Column, scale: dict[str, float] | None = None) -> Column:
    scale = GRADE_SCALE if scale is None else scale
    return F.coalesce(result.isin(list(scale)), F.lit(False))
