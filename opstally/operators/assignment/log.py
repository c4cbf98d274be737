"""Assignment log entries and reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    col,
    count,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
)

from opstally.functions.dates import day_of
from opstally.operators.skew import (
    with_range_buckets,
    get_latest_rows,
    with_running_total,
)

DEAL_DAY_KEYS = ("log_day", "crm_deal_id")
_ENTRY_ORDER = ("ts", "entry_id")
_MANAGER_DAY_KEYS = ("manager_id", "log_day")


def with_log_day(entries: DataFrame) -> DataFrame:
    return entries.withColumn("log_day", day_of("ts"))


def with_joined_labels(df: DataFrame) -> DataFrame:
    """Convert the ``unapplied_filters`` array to a comma-separated string."""
    return df.withColumn("unapplied_filters", array_join("unapplied_filters", ","))


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per deal and day, which supersedes the earlier ones."""
    return get_latest_rows(with_log_day(entries), DEAL_DAY_KEYS, _ENTRY_ORDER)


def to_entries(decisions: DataFrame) -> DataFrame:
    """Convert the latest accepted decision per deal and day to a log entry.

    Entry ids are stable across reruns.
    """
    accepted = decisions.filter(isnull("reject_reason"))
    return get_latest_rows(
        accepted, ["log_day", "deal_id"], ["ts", "request_id"]
    ).select(
        format_string("request-%019d", "request_id").alias("entry_id"),
        col("deal_id").alias("crm_deal_id"),
        "ts",
        "manager_id",
        "orgs_in_deal",
        "unapplied_filters",
        "log_day",
    )


def compute_daily_loads(latest_entries: DataFrame) -> DataFrame:
    """Count the deals and organizations assigned to each manager per day."""
    return latest_entries.groupBy(*_MANAGER_DAY_KEYS).agg(
        count("*").alias("deals"), F.sum("orgs_in_deal").alias("today_orgs")
    )


def count_skipped_rules(entries: DataFrame) -> DataFrame:
    """Count the latest entries by day and skipped rule, using 'none' if no rule was skipped."""
    labels = array_distinct(array_compact("unapplied_filters"))
    labels = when(size(labels) > 0, labels).otherwise(array(lit("none")))
    # Also count each entry under a null label to get the daily total in the same pass.
    labels = array_append(labels, lit(None).cast("string"))
    null_label_count = when(isnull("rule_label"), col("decisions"))
    daily_total = F.max(null_label_count).over(Window.partitionBy("log_day"))
    return (
        get_latest_entries(entries)
        .withColumn("rule_label", explode(labels))
        .groupBy("log_day", "rule_label")
        .agg(count("*").alias("decisions"), F.sum("orgs_in_deal").alias("orgs"))
        .withColumn("share_of_day", col("decisions") / daily_total)
        .filter(col("rule_label").isNotNull())
    )


def find_overloaded_days(
    entries: DataFrame, roster: DataFrame, daily_cap: int
) -> DataFrame:
    """Find days on which a manager ended above ``daily_cap``, with the first deal to exceed it."""
    latest_entries = get_latest_entries(entries.drop("unapplied_filters"))
    bucketed = with_range_buckets(latest_entries, _MANAGER_DAY_KEYS, _ENTRY_ORDER)
    running_totals = with_running_total(
        bucketed,
        "load",
        "orgs_in_deal",
        _MANAGER_DAY_KEYS,
        _ENTRY_ORDER,
        col("stretch"),
    )
    over_cap_entry = when(col("load") > daily_cap, struct(*_ENTRY_ORDER, "crm_deal_id"))
    return (
        running_totals.groupBy(*_MANAGER_DAY_KEYS)
        .agg(
            F.sum("orgs_in_deal").alias("today_orgs"),
            count("*").alias("deals"),
            F.min(over_cap_entry)["crm_deal_id"].alias("crossing_deal_id"),
            F.min(over_cap_entry)["ts"].alias("crossed_at"),
        )
        .filter(col("today_orgs") > daily_cap)
        .join(
            roster.select("account_id"), col("manager_id") == col("account_id"), "left"
        )
        .withColumn("in_roster", col("account_id").isNotNull())
        .drop("account_id")
    )


def find_stale_entries(
    entries: DataFrame, terms: DataFrame, roster: DataFrame
) -> DataFrame:
    """Find deals whose latest assignment is stale, with the first matching ``reason``.

    An assignment is stale if the deal is missing or invalid, its manager has left, or billing now
    reports a different number of organizations.
    """
    reason = (
        when(isnull("deal_id"), "deal_not_found")
        .when(isnotnull("deal_problem"), col("deal_problem"))
        .when(isnull("account_id"), "manager_left")
        .when(col("orgs_in_deal") != col("logged_orgs"), "size_changed")
    )
    return (
        get_latest_rows(entries, ["crm_deal_id"], _ENTRY_ORDER)
        .withColumnRenamed("orgs_in_deal", "logged_orgs")
        .join(terms, col("crm_deal_id") == col("deal_id"), "left")
        .join(roster, col("manager_id") == col("account_id"), "left")
        .withColumn("reason", reason)
        .filter(isnotnull("reason"))
        .select(
            "crm_deal_id", "ts", "manager_id", "logged_orgs", "orgs_in_deal", "reason"
        )
    )
