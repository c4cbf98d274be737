"""Significance tests as aggregate expressions for use with any ``groupBy``.

Each test returns a struct of ``n``, ``statistic`` and ``df``. Null and non-finite observations are
skipped. Only counts and moments are shuffled, so the tests scale to segments of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, sqrt, struct, var_samp, when

from opstally.functions.distributions import (
    normal_two_sided_p_value,
    student_t_two_sided_p_value,
)
from opstally.functions.numbers import is_finite, ratio

ALPHA = 0.05

# Statistics and p-values smaller than this in magnitude are reported as zero.
_ZERO_TOLERANCE = 1e-9

# Relative tolerance: smaller differences between observations are treated as rounding error.
_ROUNDING_NOISE = 1e-13


def require_probability(name: str, value: float) -> None:
    if not 0 < value < 1:
        raise ValueError(f"{name} must lie strictly between 0 and 1, not {value}")


def _moments(
    value: Column, magnitude: Column | None = None
) -> tuple[Column, Column, Column]:
    """Return the count, mean and sample variance.

    ``magnitude`` is the size of the operands used to compute ``value``. It scales the rounding
    tolerance within which the variance is reported as zero.
    """
    is_valid = is_finite(value)
    value = when(is_valid, value.cast("double"))
    magnitude = F.abs(value) if magnitude is None else when(is_valid, magnitude)
    is_constant = F.max(value) - F.min(value) <= F.max(magnitude) * _ROUNDING_NOISE
    return F.count(value), avg(value), when(is_constant, 0.0).otherwise(var_samp(value))


def _build_test_result(
    n: Column, effect: Column, error_variance: Column, dof: Column | None = None
) -> Column:
    dof = lit(None).cast("bigint") if dof is None else dof
    statistic = ratio(effect, sqrt(error_variance))
    return struct(n.alias("n"), statistic.alias("statistic"), dof.alias("df"))


def one_sample_t(value: Column, expected_mean: float) -> Column:
    n, mean, variance = _moments(value)
    return _build_test_result(n, mean - expected_mean, ratio(variance, n), n - 1)


def paired_t(before: Column, after: Column) -> Column:
    """Compute a paired t-test of ``before`` minus ``after`` over rows that have both values."""
    n, mean, variance = _moments(before - after, F.abs(before) + F.abs(after))
    return _build_test_result(n, mean, ratio(variance, n), n - 1)


def pooled_t(a: Column, b: Column) -> Column:
    """Compute Student's t-test for two independent samples, assuming equal variances."""
    (n_a, mean_a, variance_a), (n_b, mean_b, variance_b) = _moments(a), _moments(b)
    dof = n_a + n_b - 2
    pooled_var = ratio(variance_a * (n_a - 1) + variance_b * (n_b - 1), dof)
    return _build_test_result(
        n_a + n_b, mean_a - mean_b, ratio(pooled_var, n_a) + ratio(pooled_var, n_b), dof
    )


def welch_t(a: Column, b: Column) -> Column:
    """Compute Welch's t-test for two independent samples, with fractional degrees of freedom."""
    (n_a, mean_a, variance_a), (n_b, mean_b, variance_b) = _moments(a), _moments(b)
    error_var_a = ratio(variance_a, n_a)
    error_var_b = ratio(variance_b, n_b)
    error_var = when((n_a > 1) & (n_b > 1), error_var_a + error_var_b)
    dof = ratio(
        error_var**2, ratio(error_var_a**2, n_a - 1) + ratio(error_var_b**2, n_b - 1)
    )
    return _build_test_result(n_a + n_b, mean_a - mean_b, error_var, dof)


def proportions_z(
    trials_a: Column, successes_a: Column, trials_b: Column, successes_b: Column
) -> Column:
    """Compute a pooled two-proportion z-test from summed counts, without continuity correction."""
    pooled_rate = ratio(successes_a + successes_b, trials_a + trials_b)
    variance = pooled_rate * (1 - pooled_rate)
    return _build_test_result(
        trials_a + trials_b,
        ratio(successes_a, trials_a) - ratio(successes_b, trials_b),
        ratio(variance, trials_a) + ratio(variance, trials_b),
    )


def share_z(count: Column, total: Column, expected_share: float) -> Column:
    """Compute a one-proportion z-test against ``expected_share`` from summed counts."""
    require_probability("the expected share", expected_share)
    variance = ratio(lit(expected_share * (1 - expected_share)), total)
    return _build_test_result(total, ratio(count, total) - expected_share, variance)


def with_significance(results: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Flatten the ``test`` struct column and add ``p_value`` and ``reject_null``.

    The p-value uses the normal distribution when the degrees of freedom are null.
    """
    require_probability("alpha", alpha)

    def zero_if_negligible(column: str) -> Column:
        return when(F.abs(column) < _ZERO_TOLERANCE, 0.0).otherwise(col(column))

    is_defined = is_finite(col("test.statistic"))
    statistic, dof = col("statistic"), col("df")
    p_value = when(dof.isNull(), normal_two_sided_p_value(statistic)).otherwise(
        student_t_two_sided_p_value(statistic, dof)
    )
    return (
        results.withColumns(
            {
                "n": col("test.n"),
                "statistic": when(is_defined, zero_if_negligible("test.statistic")),
                "df": when(is_defined, col("test.df")),
            }
        )
        .drop("test")
        .withColumn("p_value", p_value)
        .withColumns(
            {
                "p_value": zero_if_negligible("p_value"),
                "reject_null": col("p_value") < alpha,
            }
        )
    )
