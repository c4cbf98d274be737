"""Deal terms, billing reconciliation and request validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    every,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    try_sum,
    when,
)

from opstally.functions.dates import day_of, parse_iso_date
from opstally.functions.numbers import zero_if_null
from opstally.operators import payloads
from opstally.operators.skew import join_summary

# Minimum service period. Shorter billed durations are raised to this value.
MIN_DURATION_DAYS = 30

_EXACT_TYPE = "decimal(38,18)"


def _deal_reject_reason() -> Column:
    is_won = col("status").eqNullSafe("won")
    has_transactions = (size("transaction_ids") > 0).eqNullSafe(True)
    return when(~is_won, "not_won").when(~has_transactions, "no_transactions")


def _explode_transaction_ids(deals: DataFrame) -> DataFrame:
    """Return one row per deal and distinct non-null transaction id."""
    txn_id = explode(array_distinct("transaction_ids")).alias("txn_id")
    return deals.select("deal_id", txn_id).filter(col("txn_id").isNotNull())


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of each request and add ``log_day``."""
    return requests.distinct().withColumn("log_day", day_of("ts"))


def filter_requested_deals(deals: DataFrame, requests: DataFrame) -> DataFrame:
    return deals.join(requests.select("deal_id").distinct(), "deal_id", "left_semi")


def get_referenced_transactions(transactions: DataFrame, deals: DataFrame) -> DataFrame:
    """Filter transactions to those referenced by at least one deal."""
    return transactions.join(
        _explode_transaction_ids(deals).select("txn_id").distinct(),
        "txn_id",
        "left_semi",
    )


def screen_deals(deals: DataFrame) -> DataFrame:
    """Return each deal's ``deal_problem``, if any, based on the deal record alone."""
    return deals.select("deal_id", _deal_reject_reason().alias("deal_problem"))


def _aggregate_billing(deals: DataFrame, transactions: DataFrame) -> DataFrame:
    """Aggregate transactions per deal into integer ``orgs`` and ``days``, or a ``billing_problem``.

    Deals with no matching transaction are omitted. Payloads are decoded before the join, so only a
    few numbers per transaction are shuffled.
    """
    decoded = payloads.with_fields(transactions).select(
        "txn_id",
        isnotnull("problem").alias("is_bad"),
        *(col(field).try_cast(_EXACT_TYPE).alias(field) for field in payloads.FIELDS),
        (col("day_sum").cast("double") - col("reputation_sum").cast("double")).alias(
            "lead"
        ),
    )
    sums = {
        name: when(every(isnotnull(name)), try_sum(name)) for name in payloads.FIELDS
    }
    # Fall back to comparing doubles when the amounts overflow the decimal type.
    use_premium = coalesce(sums["day_sum"] > sums["reputation_sum"], F.sum("lead") > 0)
    days = when(use_premium, sums["premium_days"]).otherwise(sums["reputation_days"])
    orgs = sums["orgs"].try_cast("bigint")
    days = days.try_cast("bigint")
    problem = when(bool_or("is_bad"), "bad_payload")
    problem = problem.when(orgs.isNull() | days.isNull(), payloads.OUT_OF_RANGE)
    return (
        _explode_transaction_ids(deals.filter(_deal_reject_reason().isNull()))
        .join(decoded, "txn_id")
        .groupBy("deal_id")
        .agg(orgs.alias("orgs"), days.alias("days"), problem.alias("billing_problem"))
    )


def derive_terms(deals: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return each deal's size and duration, or the ``deal_problem`` that makes it invalid.

    The duration comes from the product with the higher revenue, or from reputation on a tie. A size
    or duration that overflows marks the deal 'out_of_range', so a single deal cannot fail the run.
    """
    problem = coalesce("deal_problem", "billing_problem")
    is_valid = problem.isNull()
    days = zero_if_null("days")
    return (
        screen_deals(deals)
        .join(_aggregate_billing(deals, transactions), "deal_id", "left")
        .select(
            "deal_id",
            problem.alias("deal_problem"),
            when(is_valid, zero_if_null("orgs")).alias("orgs_in_deal"),
            when(is_valid, greatest(days, lit(MIN_DURATION_DAYS))).alias(
                "duration_days"
            ),
            when(is_valid, days < MIN_DURATION_DAYS).alias("was_floored"),
        )
    )


def validate_requests(requests: DataFrame, screened_deals: DataFrame) -> DataFrame:
    """Deduplicate requests and add their deal's columns, ``start_day`` and ``reject_reason``.

    ``screened_deals`` comes from :func:`screen_deals` or :func:`derive_terms`. ``start_day``
    defaults to the day of the request when ``start_date`` is null or empty.
    """
    is_date_missing = isnull("start_date") | (col("start_date") == "")
    start_day = when(is_date_missing, col("log_day")).otherwise(
        parse_iso_date(col("start_date"))
    )
    reason = (
        when(isnull("start_day"), "bad_start_date")
        .when(isnull("is_known"), "deal_not_found")
        .otherwise(col("deal_problem"))
    )
    known_deals = screened_deals.withColumn("is_known", lit(True))
    return (
        join_summary(deduplicate_requests(requests), known_deals, ["deal_id"])
        .withColumn("start_day", start_day)
        .withColumn("reject_reason", reason)
        .drop("start_date", "is_known", "deal_problem")
    )


def find_billing_mismatches(deals: DataFrame, transactions: DataFrame) -> DataFrame:
    """Find transactions that are missing from billing or not referenced by exactly one won deal."""
    references = _explode_transaction_ids(
        deals.filter(col("status") == "won")
    ).withColumn("is_billed", lit(False))
    billed = transactions.select("txn_id", lit(True).alias("is_billed"))
    problem = (
        when(~bool_or("is_billed"), "not_billed")
        .when(count("deal_id") > 1, "shared")
        .when(count("deal_id") == 0, "unclaimed")
    )
    return (
        references.unionByName(billed, allowMissingColumns=True)
        .groupBy("txn_id")
        .agg(
            problem.alias("problem"),
            count("deal_id").alias("won_deals"),
            F.min("deal_id").alias("first_deal_id"),
        )
        .filter(col("problem").isNotNull())
    )
