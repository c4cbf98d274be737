"""Daily reconciliation of stored views against the event log."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from opstally.functions.dates import DayRange
from opstally.functions.numbers import zero_if_null
from opstally.operators.reconcile import audit
from opstally.operators.reconcile.notices import build_audit_notices
from opstally.operators.reconcile.views import ViewSpec, describe_views
from opstally.operators.reshape import union_by_name
from opstally.scratch import materialize, scratch_scope
from opstally.sources.catalog import ViewCatalog
from opstally.sources.outbox import Outbox
from opstally.sources.stored import StoredTable
from opstally.sources.tables import literal_table

LOOKBACK_DAYS = 30

# SQLSTATE class for errors caused by data values, such as a failed cast.
_DATA_EXCEPTION_SQLSTATE_CLASS = "22"

_FINDING_SCHEMA = """
    view_name string, event_date date, bad_hours bigint, source_rows bigint, run_date date"""
_REPORT_SCHEMA = """
    view_name string, status string, problem_days bigint, dropped_days bigint,
    bad_hours_before bigint, bad_hours_after bigint, rows_before bigint, rows_after bigint,
    attempt int, run_date date"""


def _require_views(
    views: list[ViewSpec], view_errors: Mapping[str, str]
) -> list[ViewSpec]:
    if not views:
        raise ValueError(f"no view can be audited: {view_errors}")
    return views


def build_catalog_inventory(events: DataFrame, catalog: ViewCatalog) -> DataFrame:
    """Return the catalog's usable views with their stored and expected row counts."""
    views = _require_views(*catalog.usable_views(events))
    return audit.build_inventory(
        audit.union_expected_and_stored(events, catalog.stored_rows(views), views),
        views,
    )


def _snapshot_hourly_counts(
    events: DataFrame, catalog: ViewCatalog, views: Sequence[ViewSpec], days: DayRange
) -> DataFrame:
    """Materialize expected and stored hourly counts so a later repair doesn't change them."""
    combined_rows = audit.union_expected_and_stored(
        events, catalog.stored_rows(views), views, days
    )
    return materialize(audit.count_by_hour(combined_rows), "hourly-counts")


def _audit_views(
    events: DataFrame, catalog: ViewCatalog, days: DayRange
) -> tuple[list[ViewSpec], dict[str, str], DataFrame]:
    """Return the auditable views, error messages for the other views, and the hourly counts.

    If a view filter raises a data exception, each view is retried separately to isolate the failure.
    """
    views, view_errors = catalog.usable_views(events, to_repair=True)

    def try_snapshot(selected_views: Sequence[ViewSpec]) -> DataFrame | str:
        try:
            return _snapshot_hourly_counts(events, catalog, selected_views, days)
        except PySparkException as error:
            if not (error.getSqlState() or "").startswith(
                _DATA_EXCEPTION_SQLSTATE_CLASS
            ):
                raise
            return str(error).splitlines()[0]

    hourly_counts = try_snapshot(_require_views(views, view_errors))
    if isinstance(hourly_counts, str):
        results = {view.name: try_snapshot([view]) for view in views}
        view_errors |= {
            name: result for name, result in results.items() if isinstance(result, str)
        }
        views = _require_views(
            [view for view in views if view.name not in view_errors], view_errors
        )
        hourly_counts = union_by_name(*(results[view.name] for view in views))
    return views, view_errors, hourly_counts


def repair(
    events: DataFrame,
    catalog: ViewCatalog,
    views: Sequence[ViewSpec],
    findings: DataFrame,
) -> None:
    """Fully reload or drop each mismatched day, skipping alert-only views.

    There is at most one finding per view and day in the lookback window. A day left partially
    written by an interrupted run is flagged again, so the next run completes the repair.
    """
    repairable_names = [view.name for view in views if not view.alert_only]
    to_reload = defaultdict(list)
    to_drop = defaultdict(list)
    for finding in findings.filter(col("view_name").isin(repairable_names)).collect():
        days_by_view = to_reload if finding.source_rows else to_drop
        days_by_view[finding.view_name].append(finding.event_date)
    catalog.reload_days(events, views, to_reload)
    for name, days in to_drop.items():
        catalog.drop_days(name, days)


def run_repair(
    events: DataFrame,
    catalog: ViewCatalog,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Repair the declared views without sending notifications, then return all their rows."""
    with scratch_scope(events.sparkSession):
        views, _, hourly_counts = _audit_views(
            events, catalog, DayRange.before(run_date, lookback_days)
        )
        repair(events, catalog, views, audit.find_mismatched_days(hourly_counts))
    return catalog.stored_rows(views)


def notify(
    findings: DataFrame,
    views: Sequence[ViewSpec],
    view_errors: Mapping[str, str],
    outbox: Outbox,
    run_date: date,
) -> None:
    outbox.post(
        build_audit_notices(
            audit.summarize_findings_by_view(findings, views), view_errors, run_date
        )
    )


def _count_view_rows(
    catalog: ViewCatalog, views: Sequence[ViewSpec], name: str
) -> DataFrame:
    return catalog.stored_rows(views).groupBy("view_name").agg(count("*").alias(name))


def _build_report(
    views: DataFrame,
    findings: DataFrame,
    remaining_findings: DataFrame,
    *row_counts: DataFrame,
) -> DataFrame:
    """Summarize each view's findings before and after repair in a single aggregation."""
    metrics = union_by_name(
        views,
        findings.withColumnRenamed("bad_hours", "bad_hours_before"),
        remaining_findings.select(
            "view_name", col("bad_hours").alias("bad_hours_after")
        ),
        *row_counts,
    )
    problem_days = count("event_date")
    alert_only = bool_or("alert_only")
    days_without_source = count_if(col("source_rows") == 0)
    sum_columns = ["bad_hours_before", "bad_hours_after", "rows_before", "rows_after"]
    return metrics.groupBy("view_name").agg(
        when(problem_days == 0, "ok")
        .when(alert_only, "alert")
        .otherwise("repaired")
        .alias("status"),
        problem_days.alias("problem_days"),
        when(alert_only, 0).otherwise(days_without_source).alias("dropped_days"),
        *(zero_if_null(F.sum(name)).alias(name) for name in sum_columns),
    )


def _save_report_attempt(report: DataFrame, path: str, run_date: date) -> DataFrame:
    """Append the report with the run date's next ``attempt`` number and read it back."""
    table = StoredTable(report.sparkSession, path, _REPORT_SCHEMA, "run_date")
    attempt = 1 + (table.read([run_date]).agg(F.max("attempt")).first()[0] or 0)
    attempt_report = report.withColumns(
        {"attempt": lit(attempt), "run_date": lit(run_date)}
    )
    table.append_new(attempt_report, ["attempt"], [run_date])
    return (
        table.read([run_date])
        .filter(col("attempt") == attempt)
        .drop("attempt", "run_date")
    )


def run_reconciliation(
    events: DataFrame,
    catalog: ViewCatalog,
    output_dir: str,
    run_date: date,
    lookback_days: int = LOOKBACK_DAYS,
    two_way: bool = False,
) -> DataFrame:
    """Audit every declared view, repair mismatched days, post notifications and re-audit.

    Returns one row per view; each attempt's report is appended to ``<output_dir>/reconciliations``.
    A view with an invalid definition gets status ``unusable`` and an alert without blocking the
    others. Findings are written to ``<output_dir>/findings`` before any repair. Notifications in
    ``<output_dir>/outbox`` are built from that table, so they cover all attempts for the run date.
    """
    spark = events.sparkSession
    days = DayRange.before(run_date, lookback_days)
    findings_table = StoredTable(
        spark, f"{output_dir}/findings", _FINDING_SCHEMA, "run_date"
    )

    with scratch_scope(spark):
        views, view_errors, hourly_counts = _audit_views(events, catalog, days)
        findings = audit.find_mismatched_days(hourly_counts, two_way)
        counts_before = materialize(
            _count_view_rows(catalog, views, "rows_before"), "sizes"
        )
        run_findings = findings.withColumn("run_date", lit(run_date))
        findings_table.append_new(run_findings, ["view_name", "event_date"], [run_date])

        repair(events, catalog, views, findings)

        outbox = Outbox(spark, f"{output_dir}/outbox")
        notify(findings_table.read([run_date]), views, view_errors, outbox, run_date)
        stored_rows = catalog.stored_rows(views).filter(days.contains("event_date"))
        remaining_findings = audit.find_mismatched_days(
            audit.recount_stored(hourly_counts, stored_rows), two_way
        )
        counts_after = _count_view_rows(catalog, views, "rows_after")
        audit_report = _build_report(
            describe_views(spark, views),
            findings,
            remaining_findings,
            counts_before,
            counts_after,
        )
        unusable_views = [(name, "unusable") for name in view_errors]
        report = union_by_name(
            audit_report,
            literal_table(spark, unusable_views, "view_name string, status string"),
        )
        return _save_report_attempt(report, f"{output_dir}/reconciliations", run_date)
