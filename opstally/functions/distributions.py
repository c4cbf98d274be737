"""Two-sided p-values, computed with the Commons Math library that ships with Spark."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_reflect, when

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    java_class = lit(f"{_SPECIAL_FUNCTIONS}.{class_name}")
    return try_reflect(java_class, lit(method), *double_args).cast("double")


def normal_two_sided_p_value(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution."""
    return when(
        z.isNotNull(), _call_special_function("Erf", "erfc", F.abs(z) / math.sqrt(2))
    )


def student_t_two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of ``t`` under Student's t with ``dof`` degrees of freedom."""
    t_squared, half = t * t, lit(0.5)
    tail_prob = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t_squared), dof / 2, half
    )
    # For t near zero, dof / (dof + t_squared) rounds to 1, so use the complement for accuracy.
    central_prob = _call_special_function(
        "Beta", "regularizedBeta", t_squared / (dof + t_squared), half, dof / 2
    )
    return when(
        dof > 0, when(t_squared < 1, 1 - central_prob).when(t_squared >= 1, tail_prob)
    )
