"""Lookups and general-purpose report tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, desc, explode

from opstally.operators import reshape
from opstally.operators.assignment.deals import (
    get_referenced_transactions,
    filter_requested_deals,
)
from opstally.operators.assignment.managers import ACCOUNT_OBJECT_TYPES
from opstally.queries import AS_OF
from opstally.sources.activity import summarize_account_activity
from opstally.sources.catalog import quote_name
from opstally.sources.saved_queries import load_query, save_query
from opstally.sources.tables import read_table, table_path

_MONTHLY_REVENUE = """
SELECT market_id, cal_year, cal_month, sum(total) AS total, sum(reputation) AS reputation,
       count(total) AS days_reported
FROM parquet.{revenue}
GROUP BY market_id, cal_year, cal_month
"""


def scan_saved_query(
    spark: SparkSession, data_dir: str, name: str = "monthly_revenue"
) -> DataFrame:
    """Save a query for revenue by market and month in the catalog, then load it by name."""
    revenue_path = quote_name(table_path(data_dir, "daily_revenue"))
    save_query(spark, name, _MONTHLY_REVENUE.format(revenue=revenue_path))
    return load_query(spark, name)


def scan_parameterized(
    spark: SparkSession,
    data_dir: str,
    object_types: Sequence[str] = ACCOUNT_OBJECT_TYPES,
    as_of: date = AS_OF,
) -> DataFrame:
    """Summarize activity for the managers listed by the team that sent the latest request.

    ``object_types`` are matched as literal values, even if they contain quotes.
    """
    requests = read_table(spark, data_dir, "deal_requests")
    latest_pool = (
        requests.orderBy(desc("ts"), desc("request_id")).select("pool").limit(1)
    )
    manager_ids = requests.join(latest_pool, "pool", "left_semi").select(
        explode("managers")
    )
    return summarize_account_activity(
        read_table(spark, data_dir, "activity_log"), manager_ids, object_types, as_of
    )


def scan_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the billing payloads referenced by the requested deals, without duplicates."""
    requests = read_table(spark, data_dir, "deal_requests")
    deals = filter_requested_deals(read_table(spark, data_dir, "crm_deals"), requests)
    transactions = read_table(spark, data_dir, "billing_transactions")
    return get_referenced_transactions(transactions, deals).select("txn_id", "payload")


def explode_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode event tags into one row per event and tag."""
    event_tags = read_table(spark, data_dir, "source_events").select(
        "event_id", "tag_text"
    )
    return reshape.explode_values(event_tags, "tag_text", "tag_position", "tag")


def total_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue feed with a grand total row."""
    measures = ["days_in_data", "total", "reputation"]
    revenue = read_table(spark, data_dir, "daily_revenue")
    return reshape.with_total_row(
        revenue.select("market_id", "revenue_date", *measures), measures
    )


def subtotal_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up planned service periods by manager and product, by manager, and overall."""
    return reshape.with_subtotals(
        read_table(spark, data_dir, "renewal_plan"),
        keys=["pm_id", "product"],
        kinds=["detail", "manager", "total"],
        measures=[
            count("*").alias("plan_rows"),
            count_distinct("org_id").alias("orgs"),
        ],
    )
