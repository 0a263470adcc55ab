"""Statistical helpers that Spark SQL lacks."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    java_method,
    lit,
    shiftright,
    size,
    sort_array,
    when,
)

# Scales a median absolute deviation to the standard deviation of normally distributed values.
MAD_TO_SIGMA = 1.4826


def array_median(values: Column) -> Column:
    """Return the median of a short array, averaging the two middle values if its length is even."""
    sorted_values = sort_array(values)
    count = size(values)
    return (
        get(sorted_values, shiftright(count - 1, 1))
        + get(sorted_values, shiftright(count, 1))
    ) / 2


def t_test_p_value(t_statistic: Column, dof: Column) -> Column:
    """Return the two-sided p-value under Student's t distribution with ``dof`` degrees of freedom."""
    t_squared = t_statistic * t_statistic
    half = lit(0.5)
    tail_prob = _incomplete_beta(dof / (dof + t_squared), dof / 2, half)
    # For t near zero the argument above rounds to 1 in double precision, so use the complement instead.
    central_prob = _incomplete_beta(t_squared / (dof + t_squared), half, dof / 2)
    return when(t_squared < 1, 1 - central_prob).otherwise(tail_prob)


def _incomplete_beta(x: Column, a: Column, b: Column) -> Column:
    """Evaluate the regularised incomplete beta function using the Commons Math library that ships with Spark."""
    value = java_method(
        lit("org.apache.commons.math3.special.Beta"), lit("regularizedBeta"), x, a, b
    )
    return value.cast("double")
