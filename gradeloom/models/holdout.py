"""Deterministic train/test split of students."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradeloom.schema import STUDENT_KEY


def is_held_out() -> Column:
    """Return whether the row is in the holdout set: student ids ending in 0 or 5 (about 20%).

    Splitting by id keeps all of a person's enrolments in the same split.
    """
    return F.expr(f"right(substring_index({STUDENT_KEY}, '_', 1), 1) IN ('0', '5')")
