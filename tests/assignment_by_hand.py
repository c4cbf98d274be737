"""A naive, sequential reference implementation of deal assignment, and test data for it."""

import hashlib
import json
import random
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from opstally.queries import assignment_sql
from tests.support import run_sql

COLUMNS = (
    "request_id",
    "reject_reason",
    "orgs_in_deal",
    "manager_id",
    "unapplied_filters",
)


def _filter_candidates(
    candidates: list[dict], get_load: Callable, is_novice: Callable
) -> tuple[list, list]:
    rules = {
        "start_month_orgs_less_than_20": lambda c: c["start_month_orgs"] + get_load(c)
        <= 20,
        "end_month_orgs_less_than_15": lambda c: c["end_month_orgs"] + get_load(c)
        <= 15,
        "total_orgs_less_than_140": lambda c: c["total_orgs"] + get_load(c) <= 140,
        "today_orgs_less_than_3": lambda c: get_load(c) <= 3,
        "novice": is_novice,
    }
    unapplied_filters = []
    for label, predicate in rules.items():
        eligible = [candidate for candidate in candidates if predicate(candidate)]
        if eligible:
            candidates = eligible
        else:
            unapplied_filters.append(label)
    return [candidate["account_id"] for candidate in candidates], unapplied_filters


def compute_reference_assignments(
    data_dir: str,
    ledger_expr: str = "ts::DATE",
    draw_by: str = "request_id",
    order: str = "ts, request_id",
    columns: Sequence[str] = COLUMNS,
) -> list[tuple]:
    """Return ``columns`` per request. Each ``ledger_expr`` value gets a copy of the daily log."""

    def fetch_rows(sql: str) -> list[dict]:
        return run_sql(sql, data_dir).to_pylist()

    reasons = {
        r["request_id"]: r["reject_reason"]
        for r in fetch_rows(assignment_sql.VALIDATE_DEALS)
    }
    terms = {row["deal_id"]: row for row in fetch_rows(assignment_sql.DEAL_TERMS)}
    first_seen = {
        r["account_id"]: r["first_seen"].date()
        for r in fetch_rows(assignment_sql.ACCOUNT_FIRST_SEEN)
    }
    candidates = defaultdict(list)
    initial_logs = defaultdict(list)
    for row in fetch_rows(assignment_sql.MANAGER_LOAD):
        candidates[row["request_id"]].append(row)
    for row in fetch_rows(
        "SELECT ts::DATE, crm_deal_id, manager_id, orgs_in_deal FROM assignment_log"
    ):
        day, *entry = row.values()
        initial_logs[day].append(entry)

    logs, latest_records = {}, {}

    def process_request(request: dict) -> dict:
        request_id = request["request_id"]
        deal = request["deal_id"]
        day = request["ts"].date()
        reason = reasons[request_id]
        reason = reason or (None if terms[deal]["payload_ok"] else "bad_payload")
        reason = reason or (None if candidates[request_id] else "no_candidates")
        if reason:
            return {"request_id": request_id, "reject_reason": reason}
        orgs = terms[deal]["orgs_in_deal"]
        log = [
            entry
            for entry in logs.get(request["ledger"], initial_logs[day])
            if entry[0] != deal
        ]
        eligible_ids, unapplied_filters = _filter_candidates(
            candidates[request_id],
            lambda c: orgs
            + sum(size for _, manager, size in log if manager == c["account_id"]),
            lambda c: c["account_id"] in first_seen
            and (day - first_seen[c["account_id"]]).days < 183,
        )
        selected_id = min(
            eligible_ids,
            key=lambda m: hashlib.md5(f"42:{request[draw_by]}:{m}".encode()).digest(),
        )
        logs[request["ledger"]] = [*log, (deal, selected_id, orgs)]
        latest_records.get((day, deal), {})["replaced_by"] = request_id
        latest_records[day, deal] = {
            **terms[deal],
            **next(c for c in candidates[request_id] if c["account_id"] == selected_id),
            "manager_id": selected_id,
            "today_orgs": sum(
                size for _, manager, size in log if manager == selected_id
            ),
            "survivors": len(eligible_ids),
            "unapplied_filters": ",".join(unapplied_filters),
        }
        return latest_records[day, deal]

    requests_sql = (
        f"SELECT DISTINCT *, ({ledger_expr})::VARCHAR AS ledger FROM deal_requests"
    )
    records = [
        process_request(request)
        for request in fetch_rows(f"FROM ({requests_sql}) ORDER BY {order}")
    ]
    return [tuple(map(record.get, columns)) for record in records]


def make_high_contention_tables(
    seed: int, num_requests: int = 240, hot_deal: bool = False
) -> dict[str, list]:
    """Generate two days of synthetic data where pools compete for the same managers and deals."""
    rng = random.Random(seed)
    managers = [*range(24), 2**53 + 1]
    deals = [f"deal{i}" for i in range(num_requests // 2)]

    def random_timestamp() -> datetime:
        return datetime(2024, 10, rng.choice([22, 23]), 9, rng.randrange(40))

    def random_deal() -> str:
        return deals[0] if hot_deal and rng.random() < 0.5 else rng.choice(deals)

    def random_payload() -> str:
        count = rng.choice([1, 1, 1, 2, 3, 0, -1])
        return json.dumps(
            {"count": count, "features": {"reputation": rng.choice([7, 60])}}
        )

    requests = [
        (
            i,
            random_deal() if rng.random() < 0.97 else "unknown",
            random_timestamp(),
            rng.choices([*managers, None, 999], k=rng.randrange(6)),
            rng.choice([None, None, "", "2024-11-05", "2024-11-05", "2024-11-31"]),
            f"team{rng.randrange(4)}",
        )
        for i in range(num_requests)
    ]
    return {
        "deal_requests": requests + rng.sample(requests, 10),
        "crm_deals": [
            (deal, "lost" if deal == deals[1] else "won", None, [deal])
            for deal in deals
        ],
        "billing_transactions": [
            (deal, "{" if deal == deals[2] else random_payload()) for deal in deals
        ],
        "manager_roster": [
            (manager, rng.choice([None, 50, 134, 138])) for manager in managers
        ],
        "renewal_plan": [
            (
                manager,
                f"org{org}",
                random_timestamp(),
                random_timestamp() + timedelta(30),
                "продление1",
                "reputation",
            )
            for manager in managers
            for org in range(rng.choice([0, 9, 13, 18]))
        ],
        "activity_log": [
            (
                manager,
                "user",
                random_timestamp() - timedelta(rng.choice([10, 182, 183, 400])),
            )
            for manager in managers[2:]
        ],
        "assignment_log": [
            (
                f"entry{i}",
                random_deal(),
                random_timestamp(),
                rng.choice(managers),
                rng.randrange(3),
                [],
            )
            for i in range(200 if hot_deal else 50)
        ],
    }
