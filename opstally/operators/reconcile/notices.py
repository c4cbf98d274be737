"""Notification messages for audit results."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat_ws,
    format_string,
    inline,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    when,
)

from opstally.functions.labels import format_days


def _format_view_lines(template: str, condition: Column) -> Column:
    """Aggregate one line per mismatched view meeting ``condition``, sorted by name; null if none."""
    line = format_string(template, "view_name", format_days(size("days"))).alias("line")
    entry = when(condition & (size("days") > 0), struct("view_name", line))
    return nullif(array_join(sort_array(collect_list(entry))["line"], "\n"), lit(""))


def _build_notice(kind: str, audience: str, detail: Column, header: str) -> Column:
    return struct(
        lit(kind).alias("kind"),
        lit(audience).alias("audience"),
        detail.alias("detail"),
        concat_ws("\n", lit(header), detail).alias("message"),
    )


def build_audit_notices(
    findings_by_view: DataFrame, view_errors: Mapping[str, str], run_date: date
) -> DataFrame:
    """Build a digest of reloaded views and an alert for unrepaired ones, or else an all-clear.

    ``findings_by_view`` has one row per audited view, as returned by ``summarize_findings_by_view``.
    The alert also lists ``view_errors`` for the views that could not be audited.
    """
    error_lines = [
        lit(f"{name} cannot be audited: {error}") for name, error in view_errors.items()
    ]
    alert_text = concat_ws(
        "\n", _format_view_lines("%s for %s", col("alert_only")), *error_lines
    )
    details = findings_by_view.agg(
        _format_view_lines("%s (for %s)", ~col("alert_only")).alias("digest"),
        nullif(alert_text, lit("")).alias("alert"),
    )
    digest = col("digest")
    alert = col("alert")
    null_detail = lit(None).cast("string")
    notices = array(
        _build_notice("digest", "analytics", digest, "Reloaded from the event log:"),
        _build_notice(
            "alert", "analytics", alert, "At odds with the event log and not reloaded:"
        ),
        _build_notice(
            "all_clear",
            "maintainer",
            null_detail,
            "All views agree with the event log.",
        ),
    )
    is_all_clear = (col("kind") == "all_clear") & digest.isNull() & alert.isNull()
    return (
        details.select(lit(run_date).alias("run_date"), inline(notices), digest, alert)
        .filter(col("detail").isNotNull() | is_all_clear)
        .drop("digest", "alert")
    )
