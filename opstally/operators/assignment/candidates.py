"""Candidate workloads and manager selection, with each request evaluated independently."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    isnull,
    min_by,
    try_element_at,
    when,
)

from opstally.functions.dates import day_of, month_of, is_on_days, try_add_days
from opstally.functions.numbers import zero_if_null
from opstally.operators.assignment.deals import validate_requests
from opstally.operators.assignment.rules import Policy, score, skipped_rules, with_rules
from opstally.operators.skew import join_summary
from opstally.scratch import materialize


@dataclass(frozen=True)
class AssignmentContext:
    """Reference data used to assign requests.

    ``terms`` has one row per deal, ``managers`` has one workload profile per manager (including
    ``first_seen``), and ``log`` holds the assignments made so far.
    """

    terms: DataFrame
    managers: DataFrame
    log: DataFrame


def get_listed_candidates(requests: DataFrame, managers: DataFrame) -> DataFrame:
    """Return one row per request and distinct listed manager that exists in ``managers``."""
    exploded = requests.withColumn("account_id", explode(array_distinct("managers")))
    return join_summary(exploded.drop("managers"), managers, ["account_id"], "inner")


def compute_candidate_loads(validated: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return accepted requests' candidates with renewals in the deal's start and end months."""
    accepted = validated.filter(isnull("reject_reason")).withColumn(
        "end_day", try_add_days(col("start_day"), col("duration_days"))
    )
    start_orgs = try_element_at("renewals", month_of("start_day"))["starting_orgs"]
    end_orgs = try_element_at("renewals", month_of("end_day"))["ending_orgs"]
    return (
        get_listed_candidates(accepted, profiles)
        .withColumns(
            {
                "start_month_orgs": zero_if_null(start_orgs),
                "end_month_orgs": zero_if_null(end_orgs),
            }
        )
        .drop("renewals")
    )


def logged_orgs(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Sum the logged ``orgs`` by day, manager and deal, for the days that have requests."""
    days = [row[0] for row in requests.select(day_of("ts")).distinct().collect()]
    grouped = log.filter(is_on_days("ts", days)).groupBy(
        day_of("ts").alias("log_day"),
        col("manager_id").alias("account_id"),
        col("crm_deal_id").alias("deal_id"),
    )
    return materialize(grouped.agg(F.sum("orgs_in_deal").alias("orgs")), "logged")


def with_day_load(candidates: DataFrame, log_totals: DataFrame) -> DataFrame:
    """Add ``day_load``, the candidate's total logged organizations on the request's day."""
    join_keys = ["log_day", "account_id"]
    loads = log_totals.groupBy(join_keys).agg(F.sum("orgs").alias("day_load"))
    return join_summary(candidates, loads, join_keys).withColumn(
        "day_load", zero_if_null("day_load")
    )


def with_today_orgs(candidates: DataFrame, log_totals: DataFrame) -> DataFrame:
    """Add ``today_orgs``, the daily load excluding the deal being assigned."""
    join_keys = ["log_day", "account_id", "deal_id"]
    return (
        join_summary(with_day_load(candidates, log_totals), log_totals, join_keys)
        .withColumn("today_orgs", col("day_load") - zero_if_null("orgs"))
        .drop("day_load", "orgs")
    )


def _select_best_candidates(
    validated: DataFrame, managers: DataFrame, log_totals: DataFrame, policy: Policy
) -> DataFrame:
    return (
        with_rules(
            with_today_orgs(compute_candidate_loads(validated, managers), log_totals),
            policy,
        )
        .select(
            "request_id", "account_id", "draw", score(col("today_orgs")).alias("score")
        )
        .withColumn("best", F.max("score").over(Window.partitionBy("request_id")))
        .filter(col("score") == col("best"))
    )


def survivors(
    requests: DataFrame, context: AssignmentContext, policy: Policy = Policy()
) -> DataFrame:
    """Return the top-scoring candidates and skipped rules for each request independently."""
    validated = validate_requests(requests, context.terms)
    return _select_best_candidates(
        validated, context.managers, logged_orgs(context.log, requests), policy
    ).select(
        "request_id",
        "account_id",
        skipped_rules(col("score"), policy).alias("unapplied_filters"),
    )


def to_decisions(validated: DataFrame, picks: DataFrame, policy: Policy) -> DataFrame:
    """Return each request with its pick (``manager_id`` and skipped rules) or ``reject_reason``."""
    is_assigned = col("manager_id").isNotNull()
    return validated.join(picks, "request_id", "left").select(
        "request_id",
        "deal_id",
        "pool",
        "ts",
        "log_day",
        coalesce("reject_reason", when(~is_assigned, "no_candidates")).alias(
            "reject_reason"
        ),
        when(is_assigned, col("orgs_in_deal")).alias("orgs_in_deal"),
        "start_day",
        "duration_days",
        when(is_assigned, col("was_floored")).alias("was_floored"),
        *(column for column in picks.columns if column not in ("request_id", "score")),
        skipped_rules(col("score"), policy).alias("unapplied_filters"),
    )


def suggest_managers(
    requests: DataFrame, context: AssignmentContext, policy: Policy = Policy()
) -> DataFrame:
    """Return an independent decision for each request, with the number of ``survivors``."""
    validated = materialize(
        validate_requests(requests, context.terms), "checked-requests"
    )
    picks = (
        _select_best_candidates(
            validated, context.managers, logged_orgs(context.log, validated), policy
        )
        .groupBy("request_id", "score")
        .agg(
            count("*").alias("survivors"),
            min_by("account_id", "draw").alias("manager_id"),
        )
    )
    return to_decisions(validated, picks, policy)
