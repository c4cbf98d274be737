"""DuckDB reference queries for the experiment reports with default parameters.

Dwell times are summed as decimals, and p-values are integrated numerically with Simpson's rule.
"""

_Z_SCORE_SUM = "2.801581787013578::DOUBLE"
_INTEGRATION_STEPS = 2000


def _two_tailed_p_value(statistic: str, density: str) -> str:
    """Build SQL for twice the tail integral of ``density``, substituting x = |statistic| + e^u."""
    u = f"(i * 60.0::DOUBLE / {_INTEGRATION_STEPS} - 30)"
    density_at_x = density.format(x=f"(abs({statistic}) + exp({u}))")
    tail_area = f"""list_sum([if(i % 2 = 1, 4, 2) * exp({u}) * {density_at_x} FOR i IN range(1, {_INTEGRATION_STEPS})])
               * 40 / {_INTEGRATION_STEPS}"""
    return f"list_transform([{tail_area}], lambda p: if(p < 1e-9, 0, p))[1]"


def _student_t_p_value(statistic: str) -> str:
    log_normalizer = "lgamma((df + 1) / 2) - lgamma(df / 2) - ln(df * pi()) / 2"
    return _two_tailed_p_value(
        statistic, f"exp({log_normalizer} - (df + 1) / 2 * ln(1 + pow({{x}}, 2) / df))"
    )


def _normal_p_value(statistic: str) -> str:
    return _two_tailed_p_value(statistic, "exp(-pow({x}, 2) / 2) / sqrt(2 * pi())")


def _with_significance(results_sql: str) -> str:
    """Add ``p_value`` and ``reject_null`` to a query whose columns end in ``t_stat`` and ``df``."""
    return f"""
    SELECT *, p_value < 0.05 AS reject_null FROM (
        SELECT *, {_student_t_p_value("t_stat")} AS p_value
        FROM (SELECT * REPLACE (if(abs(t_stat) < 1e-9, 0, t_stat) AS t_stat,
                                if(t_stat IS NULL, NULL, df) AS df) FROM ({results_sql}))
    )"""


def _mean_dwell(condition: str = "true") -> str:
    filter_clause = (
        f"FILTER (visitor_id IS NOT NULL AND isfinite(dwell_seconds) AND {condition})"
    )
    return f"avg(TRY_CAST(dwell_seconds AS DECIMAL(18, 6))) {filter_clause}"


def _variance(column: str) -> str:
    return f"if(max({column}) - min({column}) < 1e-11, 0, var_samp({column}))"


_EVENTS = "SELECT DISTINCT *, coalesce(event_type = 'booking', false) AS booked FROM source_events"

_AB_EVENTS = (
    f"SELECT * FROM ({_EVENTS}) WHERE experiment IS NOT NULL AND arm IN ('A', 'B')"
)

_ARM_COUNTS = """
    count(*) FILTER (arm = 'A') AS trials_a, count(*) FILTER (arm = 'A' AND booked) AS successes_a,
    count(*) FILTER (arm = 'B') AS trials_b, count(*) FILTER (arm = 'B' AND booked) AS successes_b
"""

_ARM_MOMENTS = f"""
SELECT experiment, count(a) AS n_a, count(b) AS n_b, avg(a) AS mean_a, avg(b) AS mean_b,
       {_variance("a")} AS var_a, {_variance("b")} AS var_b
FROM (SELECT experiment, {_mean_dwell("arm = 'A'")} AS a, {_mean_dwell("arm = 'B'")} AS b
      FROM ({_AB_EVENTS}) GROUP BY experiment, visitor_id)
GROUP BY experiment"""


def _one_sample_ttest_sql(events_sql: str, group_key: str) -> str:
    return _with_significance(f"""
    SELECT {group_key}, count(x) AS n, avg(x) AS mean_dwell,
           (avg(x) - 31) / nullif(sqrt({_variance("x")} / count(x)), 0) AS t_stat,
           count(x) - 1 AS df
    FROM (SELECT {group_key}, {_mean_dwell()} AS x FROM ({events_sql}) GROUP BY {group_key}, visitor_id)
    GROUP BY {group_key}""")


def _paired_ttest_sql(group_keys: str) -> str:
    return _with_significance(f"""
    SELECT {group_keys}, count(d) AS n, avg(x) FILTER (d IS NOT NULL) AS mean_before,
           avg(y) FILTER (d IS NOT NULL) AS mean_after,
           avg(d) / nullif(sqrt({_variance("d")} / count(d)), 0) AS t_stat, count(d) - 1 AS df
    FROM (SELECT {group_keys}, {_mean_dwell("event_date < DATE '2024-10-01'")} AS x,
                 {_mean_dwell("event_date >= DATE '2024-10-01'")} AS y, x - y AS d
          FROM ({_AB_EVENTS}) GROUP BY {group_keys}, visitor_id)
    GROUP BY {group_keys}""")


def _ztest_sql(counts_sql: str) -> str:
    pooled_rate = "((successes_a + successes_b) / (trials_a + trials_b))"
    inverse_size_sum = "(1 / nullif(trials_a, 0) + 1 / nullif(trials_b, 0))"
    return f"""
    SELECT *, {_normal_p_value("z_stat")} AS p_value FROM (
        SELECT *, (successes_a / nullif(trials_a, 0) - successes_b / nullif(trials_b, 0))
                  / nullif(sqrt({pooled_rate} * (1 - {pooled_rate}) * {inverse_size_sum}), 0) AS z_stat
        FROM ({counts_sql})
    )"""


def _exact_sample_size(target_rate: str, ratio: str) -> str:
    cohens_h = (
        f"2 * asin(sqrt(least({target_rate}, 1))) - 2 * asin(sqrt(baseline_rate))"
    )
    sample_size = f"pow({_Z_SCORE_SUM} / nullif({cohens_h}, 0), 2) * (1 + 1 / {ratio})"
    return f"if({target_rate} <= 1 + 1e-15, {sample_size}, NULL)"


def _follow_up_sizes_sql(min_effects: str, target_rate: str, group_a_size: str) -> str:
    return f"""
    SELECT experiment, min_effect, ratio, baseline_rate,
           {_exact_sample_size(target_rate, "ratio")} AS exact_size,
           {group_a_size}::BIGINT AS group_a, group_a * ratio AS group_b, group_a + group_b AS total_size
    FROM (
        SELECT experiment, count(DISTINCT visitor_id) AS visitors,
               count(DISTINCT visitor_id) FILTER (booked) / visitors AS baseline_rate
        FROM ({_AB_EVENTS}) WHERE arm = 'A' AND visitor_id IS NOT NULL GROUP BY experiment
    ), unnest({min_effects}::DECIMAL(4, 2)[]) e(min_effect), unnest([1, 3]) r(ratio)"""


SAMPLE_SIZE_ABSOLUTE = _follow_up_sizes_sql(
    "[0.01, 0.03, 0.05]", "baseline_rate + min_effect", "trunc(exact_size)"
)

SAMPLE_SIZE_RELATIVE = _follow_up_sizes_sql(
    "[0.03, 0.10, 0.20]",
    "baseline_rate * (1 + min_effect)",
    "round_even(exact_size, 0)",
)


def _monthly_traffic_sql(segment: str) -> str:
    return f"""
    SELECT {segment}, count(DISTINCT visitor_id) AS month_size,
           count(DISTINCT visitor_id) FILTER (booked) / month_size AS baseline_rate
    FROM ({_EVENTS})
    WHERE event_date BETWEEN DATE '2024-09-23' AND DATE '2024-10-22'
      AND {segment} IS NOT NULL AND visitor_id IS NOT NULL
    GROUP BY {segment}"""


EXPERIMENT_DURATION = f"""
SELECT experiment, min_effect, ratio, coalesce(t.month_size, 0) AS month_size, total_size,
       round_even(total_size * 30 / t.month_size, 0)::BIGINT AS duration_days
FROM ({SAMPLE_SIZE_ABSOLUTE}) LEFT JOIN ({_monthly_traffic_sql("experiment")}) t USING (experiment)
"""

EXPERIMENT_SIZING_PLAN = f"""
WITH pages AS ({_monthly_traffic_sql("object_id")}),
sized AS (
    SELECT *, 'absolute' AS effect_kind, {_exact_sample_size("baseline_rate + 0.03", "3")} AS exact_size,
           trunc(exact_size)::BIGINT AS group_a
    FROM pages
    UNION ALL
    SELECT *, 'relative', {_exact_sample_size("baseline_rate * 1.03", "3")} AS exact_size,
           round_even(exact_size, 0)::BIGINT
    FROM pages
)
SELECT object_id, effect_kind, month_size, baseline_rate, exact_size, group_a,
       3 * group_a AS group_b, 4 * group_a AS total_size,
       round_even(total_size * 30 / month_size, 0)::BIGINT AS duration_days
FROM sized
"""

EXPERIMENT_PROGRESS = f"""
WITH visitors AS (
    SELECT experiment, arm, min(event_date) AS joined_on, bool_or(booked) AS booked,
           row_number() OVER (PARTITION BY experiment, arm ORDER BY min(event_date)) AS place
    FROM ({_AB_EVENTS}) WHERE visitor_id IS NOT NULL GROUP BY experiment, arm, visitor_id
),
needs AS (
    SELECT experiment, min_effect, visitors_a, visitors_b, baseline_rate,
           trunc({_exact_sample_size("baseline_rate + min_effect", "1")})::BIGINT AS needed_per_arm
    FROM (
        SELECT experiment, count(*) FILTER (arm = 'A') AS visitors_a,
               count(*) FILTER (arm = 'B') AS visitors_b,
               count(*) FILTER (arm = 'A' AND booked) / nullif(visitors_a, 0) AS baseline_rate
        FROM visitors GROUP BY experiment
    ), unnest([0.03, 0.10, 0.20]::DECIMAL(4, 2)[]) e(min_effect)
)
SELECT *, (SELECT if(count(*) = 2, max(joined_on), NULL) FROM visitors v
           WHERE v.experiment = needs.experiment AND place = needed_per_arm) AS reached_on
FROM needs
"""

TTEST_ONE_SAMPLE = f"""
SELECT * FROM ({_one_sample_ttest_sql(_EVENTS, "object_id")}) WHERE object_id IS NOT NULL AND n > 0
"""

TTEST_INDEPENDENT = _with_significance(f"""
SELECT experiment, n_a, n_b, mean_a, mean_b,
       (mean_a - mean_b) / nullif(sqrt(pooled * (1 / n_a + 1 / n_b)), 0) AS t_stat,
       n_a + n_b - 2 AS df
FROM (SELECT *, (var_a * (n_a - 1) + var_b * (n_b - 1)) / nullif(n_a + n_b - 2, 0) AS pooled
      FROM ({_ARM_MOMENTS}))""")

TTEST_WELCH = _with_significance(f"""
SELECT experiment, n_a, n_b, mean_a, mean_b,
       if(n_a > 1 AND n_b > 1, (mean_a - mean_b) / nullif(sqrt(a + b), 0), NULL) AS t_stat,
       pow(a + b, 2) / (a * a / (n_a - 1) + b * b / (n_b - 1)) AS df
FROM (SELECT *, var_a / n_a AS a, var_b / n_b AS b FROM ({_ARM_MOMENTS}))""")

TTEST_PAIRED = f"SELECT * FROM ({_paired_ttest_sql('experiment, arm')}) WHERE n > 0"

CONVERSION_RATE = f"""
SELECT experiment, arm, count(*) AS trials, count(*) FILTER (booked) AS successes,
       successes / trials AS rate,
       printf('%.2f%%', round_even(successes * 10000 / trials, 0) / 100) AS rate_label
FROM ({_EVENTS}) WHERE experiment IS NOT NULL AND arm IS NOT NULL GROUP BY experiment, arm
"""

ZTEST_PROPORTIONS = f"""
SELECT *, p_value < 0.05 AS reject_null
FROM ({_ztest_sql(f"SELECT experiment, {_ARM_COUNTS} FROM ({_AB_EVENTS}) GROUP BY ALL")})
"""

SAMPLE_RATIO_CHECK = f"""
WITH visitors AS (
    SELECT experiment, count(DISTINCT visitor_id) AS everyone,
           everyone - count(DISTINCT visitor_id) FILTER (arm = 'B') AS only_a,
           everyone - count(DISTINCT visitor_id) FILTER (arm = 'A') AS only_b,
           (only_a - only_b) / nullif(sqrt(only_a + only_b), 0) AS z_stat
    FROM ({_AB_EVENTS}) WHERE visitor_id IS NOT NULL GROUP BY experiment
)
SELECT *, p_value < 0.001 AS is_uneven FROM (
    SELECT experiment, only_a, only_b, everyone - only_a - only_b AS in_both, z_stat,
           {_normal_p_value("z_stat")} AS p_value
    FROM visitors
)
"""

EXPERIMENT_DAILY_READOUT = _ztest_sql(f"""
SELECT experiment, d.event_date, {_ARM_COUNTS}
FROM (SELECT DISTINCT experiment, event_date FROM ({_AB_EVENTS})) d
JOIN ({_AB_EVENTS}) e USING (experiment)
WHERE e.event_date <= d.event_date GROUP BY ALL""")

SIGNIFICANCE_REPORT = f"""
SELECT experiment, 'one_sample' AS test_name, n, t_stat AS statistic, df, p_value, reject_null
FROM ({_one_sample_ttest_sql(_AB_EVENTS, "experiment")})
UNION ALL
SELECT experiment, 'independent', n_a + n_b, t_stat, df, p_value, reject_null
FROM ({TTEST_INDEPENDENT})
UNION ALL
SELECT experiment, 'paired', n, t_stat, df, p_value, reject_null FROM ({_paired_ttest_sql("experiment")})
UNION ALL
SELECT experiment, 'proportions', trials_a + trials_b, z_stat, NULL, p_value, reject_null
FROM ({ZTEST_PROPORTIONS})
"""
