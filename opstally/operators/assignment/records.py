"""Audit records that explain why each deal was assigned to its manager."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from opstally.operators.assignment.candidates import compute_candidate_loads
from opstally.operators.assignment.deals import MIN_DURATION_DAYS
from opstally.operators.skew import with_range_buckets, with_next_value


def build_decision_records(decisions: DataFrame, managers: DataFrame) -> DataFrame:
    """Return the accepted decisions with the assigned manager's loads.

    ``replaced_by`` is the next request that reassigned the same deal on the same day, if any.
    """
    deal_keys = ["log_day", "deal_id"]
    order_cols = ["ts", "request_id"]
    enriched = compute_candidate_loads(
        decisions.withColumn("managers", array("manager_id")), managers
    )
    bucketed = with_range_buckets(enriched, deal_keys, order_cols)
    return with_next_value(
        bucketed, "replaced_by", col("request_id"), deal_keys, order_cols, "stretch"
    )


def build_duration_warnings(decisions: DataFrame, deals: DataFrame) -> DataFrame:
    """Return decisions billed below the minimum duration, with the transactions to review."""
    warning = f"billing gives under {MIN_DURATION_DAYS} days of service; that many were assumed"
    return (
        decisions.filter("was_floored")
        .join(deals.select("deal_id", "transaction_ids"), "deal_id")
        .withColumn("warning", lit(warning))
    )
