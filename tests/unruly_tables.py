"""Randomized input tables that satisfy only their key and non-null constraints.

Values are sampled from small sets so that ties, zeros, duplicates and gaps occur frequently.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from opstally.queries import AS_OF


def _date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


def _make_pacing_tables(rng: random.Random) -> dict[str, list]:
    def sample_amount() -> Decimal | None:
        amount = rng.choice(
            [None, 0, "0.01", 100, 100, 250_000, 350_000, -100, "99.99"]
        )
        return None if amount is None else Decimal(amount)

    calendar, workday_count = [], 0
    for day in _date_range(date(2021, 1, 1), date(2024, 12, 31)):
        is_workday = rng.random() < 0.7 and (day.year, day.month) != (2024, 8)
        workday_count = (0 if day.day == 1 else workday_count) + is_workday
        calendar.append((day, day.year, day.month, max(workday_count, 1), is_workday))

    revenue_dates = [
        day
        for year in range(2020, 2026)
        for day in _date_range(date(year, 9, 28), date(year, 10, 9))
    ]
    revenue = [
        (
            market_id,
            day,
            day.year,
            day.month,
            rng.randint(1, 7),
            3,
            1,
            *(sample_amount() for _ in range(4)),
        )
        for market_id in range(60)
        for day in rng.sample(
            revenue_dates[: rng.choice([48, 60, 60, 72])], rng.choice([1, 2, 9, 40])
        )
    ]
    budget = [
        (
            rng.randrange(70),
            rng.choice([2023, 2024]),
            rng.choice([9, 10, 11]),
            sample_amount(),
            sample_amount(),
        )
        for _ in range(500)
    ]
    return {
        "work_calendar": calendar,
        "daily_revenue": revenue,
        "revenue_budget": budget,
    }


def _make_assignment_tables(rng: random.Random) -> dict[str, list]:
    def sample_timestamp(*days_ago: int) -> datetime:
        day = AS_OF - timedelta(rng.choice(days_ago or (0, 1, 13)))
        return datetime.combine(day, rng.choice([time.min, time(12), time.max]))

    def maybe_null(value: object) -> object:
        return value if rng.random() < 0.85 else None

    def sample_numeric_fields(*keys: str) -> dict:
        values = [None, 0, 1, 1, 2, -1, 0.5, 29.5, 60, 0.125] * 4 + ["1", True]
        return {key: rng.choice(values) for key in keys if rng.random() < 0.7}

    def sample_payload() -> str | None:
        features = rng.choice(
            [sample_numeric_fields("premium", "reputation")] * 20 + [None, []]
        )
        payload = json.dumps(
            {
                **sample_numeric_fields("count", "day_sum", "reputation_sum"),
                "features": features,
            }
        )
        return rng.choice([payload] * 20 + [None, payload[:-1]])

    def sample_array(values: list) -> list | None:
        return maybe_null(rng.choices([*values, None], k=rng.randrange(4)))

    deal_ids = [
        prefix + str(index) for prefix in ("d", "D", "д") for index in range(30)
    ]
    txn_ids = [f"t{index}" for index in range(90)]
    manager_ids = list(range(-2, 12))
    return {
        "deal_requests": [
            (
                request_id,
                rng.choice([*deal_ids, "d1 "]),
                sample_timestamp(),
                sample_array(manager_ids),
                rng.choice([None, None, "", "2024-09-30", "2024-09-31"]),
                rng.choice(["team", "Team", ""]),
            )
            for request_id in rng.sample(range(-500, 500), 300)
        ]
        * 2,
        "crm_deals": [
            (
                deal_id,
                rng.choice(["won"] * 8 + ["Won", None]),
                maybe_null(""),
                sample_array([*txn_ids, ""]),
            )
            for deal_id in deal_ids
        ],
        "billing_transactions": [
            (
                txn_id,
                sample_payload(),
                maybe_null(rng.randrange(3)),
                maybe_null(sample_timestamp(-99, -1, 0, 1, 22, 52, 70)),
            )
            for txn_id in txn_ids[5:]
        ],
        "manager_roster": [
            (manager_id, maybe_null(rng.choice([0, 138])))
            for manager_id in manager_ids[1:]
        ],
        "renewal_plan": [
            (
                maybe_null(rng.choice(manager_ids[:4])),
                maybe_null(rng.choice(["", *txn_ids[:40]])),
                maybe_null(sample_timestamp(0, 23)),
                maybe_null(sample_timestamp(-8, -9)),
                rng.choice(["продление1", "продление2", "продление1 ", None]),
                rng.choice(
                    ["reputation", "premium_norm", "premium_lite", "Reputation"]
                ),
            )
            for _ in range(900)
        ],
        "activity_log": [
            (
                maybe_null(rng.choice(manager_ids)),
                maybe_null("user"),
                sample_timestamp(-3, 9, 182, 183, 184),
            )
            for _ in range(25)
        ],
        "assignment_log": [
            (
                rng.choice("aAя") + str(index),
                rng.choice(deal_ids),
                sample_timestamp(0, 1, 13, 14),
                rng.choice(manager_ids),
                rng.randint(-2, 3),
                sample_array(["novice", "none", ""]) or [],
            )
            for index in range(200)
        ],
    }


def _make_event_tables(rng: random.Random) -> dict[str, list]:
    events, view_rows = [], []
    for event_id in range(1500):
        event_date = AS_OF - timedelta(rng.choice([0, 1, 7, 22, 23, 30, 31]))
        event_time = datetime.combine(event_date, time.min) + timedelta(
            seconds=rng.choice([-0.5, 0, 3600])
        )
        object_id = rng.choice(
            [None, "", f"page{rng.randrange(150)}", f"page{rng.randrange(150)}"]
        )
        event = (
            event_id,
            event_date,
            event_time,
            event_time + timedelta(rng.choice([-1, 0, 40])),
            rng.choice(["call", "review", "booking", "Booking", None]),
            rng.choice(["prof", "corp", "org", None]),
            object_id,
            rng.choice([None, "referrer"]),
            rng.choice([None, *range(6)]),
            rng.choice([None, f"test{int(rng.random() ** 4 * 150)}"]),
            rng.choice(["A", "A", "B", "B", "a", None]),
            rng.choice([0.1, 0.2, 0.3, 31.0, -4.0, None, float("nan"), float("-inf")]),
            rng.choice(
                [None, "", "[]", "[null]", ' ["a", "a"] ', '["a", 1]', '["a', "null"]
            ),
        )
        events += [event] * rng.choice([1, 1, 3])
        view_name = rng.choice(
            ["stat_calls", "stat_corp", "stat_prof", "stat_legacy", "Stat_Calls"]
        )
        view_rows += [
            (
                view_name,
                event_id,
                event_date,
                event_time,
                object_id,
                rng.choice([object_id, None]),
            )
        ] * rng.randrange(3)
    return {"source_events": events, "view_rows": view_rows}


def make_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    return (
        _make_pacing_tables(rng)
        | _make_assignment_tables(rng)
        | _make_event_tables(rng)
    )
