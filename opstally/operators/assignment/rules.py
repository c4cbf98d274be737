"""Soft constraints on manager workload.

Rules are applied in order, and a rule that would eliminate every candidate is skipped. No rule
depends on which other candidates remain, so the survivors are exactly the candidates with the
highest *score*: a bitmask of the rules passed, with the first rule in the most significant bit.
The zero bits of the highest score identify the skipped rules.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_get,
    col,
    concat_ws,
    lit,
    md5,
    when,
)

from opstally.operators.assignment.managers import NOVICE_DAYS, days_since_first

# One column per cap, in rule order: the maximum same-day load at which a candidate still passes.
HEADROOM_COLUMNS = ("start_month_room", "end_month_room", "total_room", "daily_room")


@dataclass(frozen=True)
class Policy:
    """Inclusive caps on a manager's organizations, and tie-breaking settings.

    Every cap includes the deal being assigned and everything assigned to the manager that day. Ties
    go to the smallest MD5 of '<seed>:<value of the draw_by column>:<account_id>'.
    """

    start_month_cap: int = 20
    end_month_cap: int = 15
    total_cap: int = 140
    daily_cap: int = 3
    novice_days: int = NOVICE_DAYS
    seed: int = 42
    draw_by: str = "request_id"

    @property
    def labels(self) -> list[str]:
        """The labels used to log skipped rules, in rule order."""
        return [
            f"start_month_orgs_less_than_{self.start_month_cap}",
            f"end_month_orgs_less_than_{self.end_month_cap}",
            f"total_orgs_less_than_{self.total_cap}",
            f"today_orgs_less_than_{self.daily_cap}",
            "novice",
        ]


def with_rules(candidates: DataFrame, policy: Policy) -> DataFrame:
    """Add the rule inputs other than daily load: headroom columns, ``is_novice`` and ``draw``."""
    # Cast to double so that an extremely large deal cannot overflow and fail the run.
    deal_orgs = col("orgs_in_deal").cast("double")
    is_novice = days_since_first(col("log_day")) < policy.novice_days
    return candidates.withColumns(
        {
            "start_month_room": policy.start_month_cap
            - deal_orgs
            - col("start_month_orgs"),
            "end_month_room": policy.end_month_cap - deal_orgs - col("end_month_orgs"),
            "total_room": policy.total_cap - deal_orgs - col("total_orgs"),
            "daily_room": policy.daily_cap - deal_orgs,
            "is_novice": is_novice.eqNullSafe(True),
            "draw": md5(concat_ws(":", lit(policy.seed), policy.draw_by, "account_id")),
        }
    )


def score(load: Column) -> Column:
    """Return the score bitmask for a candidate already assigned ``load`` organizations that day."""
    bitmask = lit(0)
    for passes_rule in [
        *(load <= col(name) for name in HEADROOM_COLUMNS),
        col("is_novice"),
    ]:
        bitmask = bitmask * 2 + passes_rule.cast("int")
    return bitmask


def skipped_rules(best_score: Column, policy: Policy) -> Column:
    """Return the labels of the rules skipped for a request, or null if the score is null."""
    top_bit = len(policy.labels) - 1
    skipped = [
        when(bit_get(best_score, lit(top_bit - position)) == 0, label)
        for position, label in enumerate(policy.labels)
    ]
    return when(best_score.isNotNull(), array_compact(array(*skipped)))
