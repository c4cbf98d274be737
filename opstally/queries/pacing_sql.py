"""DuckDB reference queries for the pacing reports with default parameters."""


def _round_half_even(expression: str, decimals: int) -> str:
    return f"round_even(({expression}) * {10**decimals}, 0) / {10**decimals} + 0"


def _percent_deviation(current: str, baseline: str) -> str:
    return _round_half_even(f"({current} / nullif({baseline}, 0) - 1) * 100", 2)


def _percent_of_budget(amount: str) -> str:
    return _round_half_even(f"{amount}::DOUBLE / nullif(budget::DOUBLE, 0) * 100", 1)


def _mean(column: str, condition: str = "true") -> str:
    return (
        f"(sum({column}) FILTER ({condition}))::DOUBLE"
        f" / nullif(count({column}) FILTER ({condition}), 0)"
    )


def _extract_amount(key: str) -> str:
    return f"""CASE WHEN json_type(document, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (document ->> '$.{key}')::DECIMAL(26, 2) ELSE 0 END"""


_SERIES = """
    SELECT market_id, 'total' AS metric, revenue_date, cal_year, cal_month,
           new_work_day_num AS work_day, total AS daily_value, cum_total AS cum_value
    FROM daily_revenue
    UNION ALL
    SELECT market_id, 'reputation', revenue_date, cal_year, cal_month,
           new_work_day_num, reputation, cum_reputation
    FROM daily_revenue"""

_BUDGETS = """
    SELECT market_id, 'total' AS metric, cal_year, cal_month, max(total_budget) AS budget
    FROM revenue_budget GROUP BY ALL
    UNION ALL
    SELECT market_id, 'reputation', cal_year, cal_month, max(reputation_budget)
    FROM revenue_budget GROUP BY ALL"""

_WITH_SETTLED = f"""
WITH series AS ({_SERIES}),
trims AS (
    SELECT market_id, metric,
           if(arg_max(daily_value, revenue_date)::DECIMAL(38, 2) * 50 * count(*) < sum(daily_value),
              2, 1) AS dropped
    FROM series WHERE daily_value IS NOT NULL GROUP BY ALL
),
settled AS (
    SELECT * FROM series JOIN trims USING (market_id, metric)
    WHERE daily_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market_id, metric ORDER BY revenue_date DESC) > dropped
)"""

_WITH_OCTOBERS = f"""{_WITH_SETTLED},
best AS (
    SELECT market_id, metric, first(cal_year ORDER BY cum_value DESC, cal_year) AS best_year
    FROM settled WHERE cal_month = 10 AND cal_year < 2024 AND cum_value IS NOT NULL GROUP BY ALL
),
octobers AS (
    SELECT market_id, metric, work_day, best_year,
           {_mean("daily_value", "cal_year = best_year")} AS best_value,
           {_mean("daily_value", "cal_year = 2024")} AS current_value,
           {_mean("cum_value", "cal_year = best_year")} AS best_total,
           {_mean("cum_value", "cal_year = 2024")} AS current_total
    FROM settled LEFT JOIN best USING (market_id, metric)
    WHERE cal_month = 10 AND (cal_year = 2024 OR cal_year = best_year)
    GROUP BY market_id, metric, work_day, best_year
)"""

PAYMENTS = f"""
    SELECT market_id, cal_date, cal_year, cal_month, work_day_num AS work_day,
           {_extract_amount("day_sum")} + {_extract_amount("reputation_sum")} AS total,
           {_extract_amount("reputation_sum")} AS reputation
    FROM (SELECT *, if(json_valid(payload), payload, '{{}}') AS document FROM billing_transactions)
    JOIN work_calendar ON cal_date = paid_at::DATE
    WHERE market_id IS NOT NULL"""

WORKDAY_SERIES = f"""
WITH payments AS (
    UNPIVOT (SELECT * FROM ({PAYMENTS}) WHERE cal_date <= DATE '2024-10-23')
    ON total, reputation INTO NAME metric VALUE amount
),
workdays AS (
    SELECT cal_date AS revenue_date, cal_year, cal_month, work_day_num AS work_day,
           count(*) OVER (PARTITION BY cal_year, cal_month, work_day_num) AS days_in_data
    FROM work_calendar QUALIFY work_day_flag
),
daily AS (
    SELECT market_id, metric, revenue_date, cal_year, cal_month, work_day, days_in_data,
           coalesce(sum(amount), 0) AS amount
    FROM (SELECT DISTINCT market_id, metric, cal_year, cal_month FROM payments)
    JOIN workdays USING (cal_year, cal_month)
    LEFT JOIN payments USING (market_id, metric, cal_year, cal_month, work_day)
    GROUP BY ALL
)
SELECT market_id, metric, revenue_date, work_day, (isodow(revenue_date) - 1)::INT AS day_of_week,
       (last_day(revenue_date) - revenue_date)::INT AS days_before_month_end,
       days_in_data::INT AS days_in_data,
       if(revenue_date <= DATE '2024-10-23', amount, NULL)::DECIMAL(28, 2) AS daily_value,
       if(revenue_date <= DATE '2024-10-23', sum(amount) OVER so_far, NULL)::DECIMAL(28, 2)
           AS cum_value
FROM daily
WINDOW so_far AS (PARTITION BY market_id, metric, cal_year, cal_month ORDER BY revenue_date)
"""

UNPIVOT_METRICS = f"""
SELECT market_id, metric, revenue_date, work_day, (isodow(revenue_date) - 1)::INT AS day_of_week,
       daily_value, cum_value
FROM ({_SERIES})
"""

WORKDAY_YEAR_PIVOT = f"""
SELECT market_id, cal_month, new_work_day_num AS work_day,
       {_mean("total", "cal_year = 2021")} AS y2021, {_mean("total", "cal_year = 2022")} AS y2022,
       {_mean("total", "cal_year = 2023")} AS y2023, {_mean("total", "cal_year = 2024")} AS y2024
FROM daily_revenue WHERE total IS NOT NULL AND cal_year BETWEEN 2021 AND 2024
GROUP BY market_id, cal_month, new_work_day_num
"""

REPORTING_PERIOD = """
WITH runs AS (
    SELECT *, if(work_day_num IN (1, 2), cal_date - INTERVAL 1 MONTH, cal_date) AS reported
    FROM work_calendar
)
SELECT cal_date AS run_date, year(reported)::INT AS report_year,
       month(reported)::INT AS report_month, monthname(reported) AS month_name,
       (SELECT max(c.work_day_num) FROM work_calendar c
        WHERE c.cal_year = year(reported) AND c.cal_month = month(reported)) AS month_work_days,
       work_day_flag AS should_run
FROM runs
"""

TRIM_UNSETTLED = f"""{_WITH_SETTLED}
SELECT market_id, metric, revenue_date, work_day, daily_value, cum_value FROM settled
"""

DATA_CUTOFF = f"""{_WITH_SETTLED},
sizes AS (SELECT market_id, metric, count(daily_value) AS valued FROM series GROUP BY ALL),
october AS (
    SELECT market_id, metric, max(revenue_date) AS last_date, max(work_day) AS last_work_day
    FROM settled WHERE cal_year = 2024 AND cal_month = 10 GROUP BY ALL
)
SELECT market_id, metric, last_date, day(last_date)::INT AS last_day, last_work_day,
       least(valued, dropped)::INT AS rows_trimmed
FROM sizes LEFT JOIN trims USING (market_id, metric) LEFT JOIN october USING (market_id, metric)
"""

BEST_PRIOR_PERIOD = f"""{_WITH_SETTLED}
SELECT * FROM (
    SELECT market_id, metric, cal_month, cal_year AS best_year, max(cum_value) AS peak,
           count(*) AS best_year_rows
    FROM settled WHERE cal_year < 2024 GROUP BY ALL HAVING peak IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY market_id, metric, cal_month
                           ORDER BY peak DESC, best_year) = 1
"""

DAILY_DEVIATION = f"""{_WITH_OCTOBERS}
SELECT market_id, metric, work_day, best_year, best_value, current_value,
       {_percent_deviation("current_value", "best_value")} AS day_diff
FROM octobers
"""

CUMULATIVE_DEVIATION = f"""{_WITH_OCTOBERS}
SELECT *, {_percent_deviation("current_total", "best_year_total")} AS cumsum_diff
FROM (
    SELECT market_id, metric, work_day, best_year,
           coalesce(best_total, max(best_total) OVER (PARTITION BY market_id, metric))
               AS best_year_total,
           current_total, best_total IS NULL AND best_year IS NOT NULL AS is_filled
    FROM octobers
)
"""

FORECAST_TO_MONTH_END = f"""{_WITH_SETTLED},
anchors AS (
    SELECT market_id, metric, max(revenue_date) AS anchor_date,
           arg_max(work_day, revenue_date) AS anchor_day,
           arg_max(cum_value, revenue_date)::DOUBLE AS anchor_total
    FROM settled WHERE cal_year = 2024 AND cal_month = 10 AND cum_value IS NOT NULL GROUP BY ALL
),
means AS (
    SELECT market_id, metric, isodow(revenue_date) AS weekday, {_mean("daily_value")} AS mean
    FROM settled GROUP BY ALL
),
steps AS (
    SELECT market_id, metric, anchor_day AS work_day, 0::DOUBLE AS added FROM anchors
    UNION ALL
    SELECT market_id, metric, work_day, coalesce(mean, 0)
    FROM (SELECT *, isodow(revenue_date) AS weekday FROM series)
    LEFT JOIN anchors USING (market_id, metric) LEFT JOIN means USING (market_id, metric, weekday)
    WHERE cal_year = 2024 AND cal_month = 10 AND coalesce(revenue_date > anchor_date, true)
)
SELECT market_id, metric, work_day,
       coalesce(anchor_total, 0)
           + sum(added) OVER (PARTITION BY market_id, metric ORDER BY work_day) AS predict_total_sum
FROM (SELECT market_id, metric, work_day, sum(added) AS added FROM steps GROUP BY ALL)
LEFT JOIN anchors USING (market_id, metric)
"""

BUDGET_ATTAINMENT = f"""
SELECT market_id, metric, work_day, budget,
       {_percent_of_budget("best_year_total")} AS best_year_percent_of_budget,
       {_percent_of_budget("current_total")} AS current_year_percent_of_budget,
       {_percent_of_budget("predict_total_sum")} AS predict_percent_of_budget
FROM ({CUMULATIVE_DEVIATION})
FULL JOIN ({FORECAST_TO_MONTH_END}) USING (market_id, metric, work_day)
LEFT JOIN (SELECT * FROM ({_BUDGETS}) WHERE cal_year = 2024 AND cal_month = 10)
    USING (market_id, metric)
"""

_OUTLOOK = f"""{_WITH_SETTLED},
lengths AS (
    SELECT market_id, metric, max(work_day) AS work_days
    FROM series WHERE cal_year = 2024 AND cal_month = 10 GROUP BY ALL
),
latest AS (
    SELECT DISTINCT ON (market_id, metric) market_id, metric, cum_value, work_day
    FROM settled WHERE cal_year = 2024 AND cal_month = 10 AND cum_value IS NOT NULL
    ORDER BY revenue_date DESC
),
finals AS (
    SELECT market_id, metric, arg_max(predict_total_sum, work_day) AS final_forecast
    FROM ({FORECAST_TO_MONTH_END}) GROUP BY ALL
)
SELECT market_id, metric, budget, if(work_days IS NULL, NULL, coalesce(cum_value, 0)) AS earned,
       if(work_days IS NULL, NULL, days_over - coalesce(work_day, 0))::INT AS work_days_behind,
       final_forecast, days_left::INT AS work_days_left,
       if(earned < budget AND work_days_behind <= 1, (budget - earned) / nullif(days_left, 0), NULL)
           AS needed_per_day,
       CASE WHEN work_days IS NULL THEN 'no_data' WHEN earned >= budget THEN 'met'
            WHEN work_days_behind > 1 THEN 'stalled'
            WHEN final_forecast >= budget THEN 'on_track' ELSE 'at_risk' END AS outlook
FROM ({_BUDGETS})
LEFT JOIN lengths USING (market_id, metric) LEFT JOIN latest USING (market_id, metric)
LEFT JOIN finals USING (market_id, metric),
(SELECT count(*) FILTER (day(cal_date) < 23) AS days_over, count(*) - days_over AS days_left
 FROM work_calendar WHERE work_day_flag AND cal_year = 2024 AND cal_month = 10)
WHERE cal_year = 2024 AND cal_month = 10 AND budget IS NOT NULL
"""

BUDGET_OUTLOOK = _OUTLOOK.replace(
    _SERIES,
    f"""SELECT * REPLACE (if(revenue_date <= '2024-10-23', daily_value, NULL) AS daily_value,
                          if(revenue_date <= '2024-10-23', cum_value, NULL) AS cum_value)
        FROM ({_SERIES})""",
)

# The pacing report, excluding the two columns that depend on a trained model.
PACING_REPORT_ACTUALS = f"""{_WITH_OCTOBERS},
workdays AS (
    SELECT market_id, metric, work_day FROM series WHERE cal_year = 2024 AND cal_month = 10
    UNION
    SELECT market_id, metric, work_day FROM octobers
),
totals AS (
    SELECT *, best_total IS NULL AND best_year IS NOT NULL AS is_filled,
           coalesce(best_total, max(best_total) OVER (PARTITION BY market_id, metric))
               AS best_year_total
    FROM workdays
    LEFT JOIN best USING (market_id, metric)
    LEFT JOIN (SELECT * EXCLUDE (best_year) FROM octobers) USING (market_id, metric, work_day)
)
SELECT market_id, metric, work_day, best_year,
       {_percent_deviation("current_value", "best_value")} AS day_diff, best_year_total, is_filled,
       current_total, {_percent_deviation("current_total", "best_year_total")} AS cumsum_diff,
       {_percent_of_budget("best_total")} AS best_year_line_percent,
       {_percent_of_budget("current_total")} AS current_year_percent_of_budget
FROM totals
LEFT JOIN (SELECT * FROM ({_BUDGETS}) WHERE cal_year = 2024 AND cal_month = 10)
    USING (market_id, metric)
"""

PAYMENT_REPORT_ACTUALS = PACING_REPORT_ACTUALS.replace(
    _SERIES,
    f"""SELECT * FROM ({_SERIES}) WHERE revenue_date < '2024-07-01'
        UNION ALL
        SELECT market_id, metric, revenue_date, year(revenue_date)::INT, month(revenue_date)::INT,
               work_day, daily_value, cum_value
        FROM ({WORKDAY_SERIES}) WHERE revenue_date >= '2024-07-01'""",
)

MONTH_END_FORECAST_REPLAY = f"""
WITH series AS ({_SERIES}),
runs AS (
    SELECT run_date, report_year AS cal_year, report_month AS cal_month
    FROM ({REPORTING_PERIOD}) WHERE should_run AND run_date <= '2024-10-23'
),
known AS NOT MATERIALIZED (
    SELECT market_id, metric, run_date, revenue_date, daily_value
    FROM series JOIN runs ON revenue_date <= run_date WHERE daily_value IS NOT NULL
),
cutoffs AS (
    SELECT market_id, metric, run_date,
           max(revenue_date, 3)[if(
               arg_max(daily_value, revenue_date)::DECIMAL(38, 2) * 50 * count(*)
                   < sum(daily_value),
               3, 2)] AS cutoff
    FROM known GROUP BY ALL
),
means AS (
    SELECT market_id, metric, run_date, isodow(revenue_date) AS weekday,
           {_mean("daily_value")} AS mean
    FROM known JOIN cutoffs USING (market_id, metric, run_date)
    WHERE revenue_date <= cutoff GROUP BY ALL
),
days AS (
    SELECT *, isodow(revenue_date) AS weekday,
           daily_value IS NOT NULL AND revenue_date <= cutoff AS is_settled,
           max(revenue_date) FILTER (is_settled AND cum_value IS NOT NULL)
               OVER (PARTITION BY market_id, metric, run_date) AS anchor
    FROM series JOIN runs USING (cal_year, cal_month)
    LEFT JOIN cutoffs USING (market_id, metric, run_date)
)
SELECT market_id, metric, run_date, cal_year AS report_year, cal_month AS report_month,
       max(work_day) FILTER (is_settled) AS last_work_day,
       sum(CASE WHEN revenue_date < anchor THEN 0 WHEN revenue_date = anchor THEN cum_value::DOUBLE
                ELSE coalesce(mean, 0) END) AS forecast,
       arg_max(cum_value, revenue_date) FILTER (revenue_date < '2024-10-01') AS actual,
       forecast / nullif(actual::DOUBLE, 0) * 100 AS percent_of_actual
FROM days LEFT JOIN means USING (market_id, metric, run_date, weekday)
GROUP BY market_id, metric, run_date, cal_year, cal_month
"""

PACING_HEADLINE = f"""
WITH standings AS (
    SELECT market_id, metric, trunc(arg_max(cumsum_diff, work_day))::BIGINT AS lead,
           max(current_total) AS peak_total,
           first(work_day ORDER BY current_total DESC, work_day)
               FILTER (current_total IS NOT NULL) AS peak_work_day
    FROM ({CUMULATIVE_DEVIATION}) GROUP BY ALL
),
forecasts AS (
    SELECT market_id, metric, arg_max(predict_total_sum, work_day) AS final_forecast
    FROM ({FORECAST_TO_MONTH_END}) GROUP BY ALL
)
SELECT market_id, metric, last_work_day, if(lead > 0, '+ ', '- ') || abs(lead) AS headline,
       peak_total, peak_work_day,
       printf('%.1f', {_round_half_even("peak_total / 1e6", 1)}) || ' (' || headline || '%)' AS peak_label,
       final_forecast,
       if(last_work_day >= 5, printf('%.1f', {_round_half_even("final_forecast / 1e6", 1)}), NULL)
           AS forecast_label,
       coalesce(last_work_day >= 5 AND last_work_day < (
           SELECT max(work_day_num) FROM work_calendar WHERE cal_year = 2024 AND cal_month = 10
       ), false) AS show_forecast_line
FROM ({DATA_CUTOFF})
LEFT JOIN standings USING (market_id, metric) LEFT JOIN forecasts USING (market_id, metric)
"""

PACING_BACKFILL = f"""{_WITH_SETTLED},
workdays AS (
    SELECT market_id, metric, cal_year, cal_month, work_day,
           {_mean("cum_value")} AS current_total, max(cum_value) AS peak
    FROM settled WHERE cum_value IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT market_id, metric, cal_year, cal_month, max(peak) AS peak, max(current_total) AS highest
    FROM workdays GROUP BY ALL
),
best AS (
    SELECT market_id, metric, m.cal_year, cal_month, earlier.cal_year AS best_year, earlier.highest
    FROM months m JOIN months earlier USING (market_id, metric, cal_month)
    WHERE earlier.cal_year < m.cal_year
    QUALIFY row_number() OVER (PARTITION BY market_id, metric, m.cal_year, cal_month
                               ORDER BY earlier.peak DESC, earlier.cal_year) = 1
)
SELECT market_id, metric, cal_year, cal_month, work_day, current_total, best_year,
       coalesce(same_workday, highest) AS best_year_total,
       {_percent_deviation("current_total", "best_year_total")} AS cumsum_diff
FROM workdays
LEFT JOIN best USING (market_id, metric, cal_year, cal_month)
LEFT JOIN (
    SELECT market_id, metric, cal_year AS best_year, cal_month, work_day,
           current_total AS same_workday
    FROM workdays
) USING (market_id, metric, best_year, cal_month, work_day)
"""

COMPANY_PACING = f"""
WITH series AS (SELECT * FROM ({_SERIES}) WHERE daily_value IS NOT NULL),
dates AS (SELECT metric, revenue_date, sum(daily_value) AS amount FROM series GROUP BY ALL),
trims AS (
    SELECT metric, if(arg_max(amount, revenue_date) * 50 * count(*) < sum(amount), 2, 1) AS dropped
    FROM dates GROUP BY ALL
),
kept AS (
    SELECT metric, revenue_date FROM dates JOIN trims USING (metric)
    QUALIFY row_number() OVER (PARTITION BY metric ORDER BY revenue_date DESC) > dropped
),
totals AS (
    SELECT metric, cal_year, work_day,
           (sum(sum(daily_value)) OVER (PARTITION BY metric, cal_year ORDER BY work_day))
               ::DECIMAL(28, 2) AS total
    FROM series JOIN kept USING (metric, revenue_date) WHERE cal_month = 10
    GROUP BY metric, cal_year, work_day
),
best AS (
    SELECT metric, first(cal_year ORDER BY total DESC, cal_year) AS best_year, max(total) AS highest
    FROM totals WHERE cal_year < 2024 GROUP BY ALL
),
budgets AS (
    SELECT metric, sum(budget) AS budget FROM ({_BUDGETS})
    WHERE cal_year = 2024 AND cal_month = 10 GROUP BY ALL
)
SELECT metric, work_day, best_year, total AS current_total,
       coalesce(same_workday, highest) AS best_year_total,
       (total::DOUBLE / nullif(best_year_total::DOUBLE, 0) - 1) * 100 AS cumsum_diff,
       total::DOUBLE / nullif(budget::DOUBLE, 0) * 100 AS percent_of_budget
FROM totals LEFT JOIN best USING (metric) LEFT JOIN budgets USING (metric)
LEFT JOIN (SELECT metric, cal_year AS best_year, work_day, total AS same_workday FROM totals)
    USING (metric, best_year, work_day)
WHERE cal_year = 2024
"""

BUDGET_HISTORY = f"""
WITH days AS (
    SELECT *, sum(daily_value) OVER (PARTITION BY market_id, metric, cal_year, cal_month
                                     ORDER BY revenue_date) AS earned
    FROM ({_SERIES}) WHERE daily_value IS NOT NULL
)
SELECT market_id, metric, cal_year, cal_month, budget, sum(daily_value)::DECIMAL(28, 2) AS actual,
       {_percent_of_budget("sum(daily_value)")} AS percent_of_budget,
       min(revenue_date) FILTER (earned >= budget) AS reached_on
FROM ({_BUDGETS}) LEFT JOIN days USING (market_id, metric, cal_year, cal_month)
WHERE budget IS NOT NULL AND (cal_year, cal_month) < (2024, 10)
GROUP BY market_id, metric, cal_year, cal_month, budget
"""

REVENUE_FEED_CHECK = """
WITH workdays AS (SELECT cal_date AS revenue_date FROM work_calendar WHERE work_day_flag),
spans AS (
    SELECT market_id, min(revenue_date) AS opened, max(revenue_date) AS closed
    FROM daily_revenue GROUP BY ALL
),
problems AS (
    SELECT market_id, revenue_date, 'missing_workday' AS problem
    FROM spans JOIN workdays ON revenue_date BETWEEN opened AND closed
    ANTI JOIN daily_revenue USING (market_id, revenue_date)
    UNION ALL
    SELECT market_id, revenue_date, 'not_a_workday'
    FROM daily_revenue ANTI JOIN workdays USING (revenue_date)
    UNION ALL
    SELECT market_id, revenue_date, 'no_value' FROM daily_revenue WHERE total IS NULL
    UNION ALL
    SELECT market_id, revenue_date, 'cumulative_mismatch' FROM daily_revenue
    QUALIFY cum_total <> sum(coalesce(total, 0))
        OVER (PARTITION BY market_id, cal_year, cal_month ORDER BY revenue_date)
)
SELECT * FROM problems WHERE revenue_date < DATE '2024-10-23'
"""
