"""Tests for payload decoding, deal terms and request validation. Malformed payloads are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from opstally.operators.payloads import with_amounts
from opstally.plans.assignment import run_payload_decoding
from opstally.queries import assignment
from tests.support import assert_rows_equal, make_df, write_tables

NOON = datetime(2024, 10, 23, 12)

VALID_PAYLOADS = {
    '{"features": {}}': (1, 0.0, 0.0, 0.0, 0.0),
    '{"count": null, "day_sum": null, "features": {"premium": null}}': (
        0,
        0.0,
        0.0,
        0.0,
        0.0,
    ),
    '\n{\n "features": {"premium": 90.5},\n "count": -2.9}\n': (
        -2,
        0.0,
        0.0,
        90.5,
        0.0,
    ),
    '{"count": 2.99999999999999999, "features": {}}': (2, 0.0, 0.0, 0.0, 0.0),
    '{"count": 1e2, "day_sum": 1e30, "features": {"reputation": 7}}': (
        100,
        1e30,
        0.0,
        0.0,
        7.0,
    ),
    '{"Count": 5, "retry": {"count": 6}, "features": {"Premium": 1}}': (
        1,
        0.0,
        0.0,
        0.0,
        0.0,
    ),
    '{"note": "\\"count\\": 9", "reputation_sum": -0.5, "features": {}}': (
        1,
        0.0,
        -0.5,
        0.0,
        0.0,
    ),
    '{"note": "'
    + "x" * 50_000
    + '", "count": 4, "features": {}}': (4, 0.0, 0.0, 0.0, 0.0),
    '{"corrupt": 1, "closed": "no", "count": 2, "count": 3, "features": {}}': (
        3,
        *[0.0] * 4,
    ),
    '{"features": {"premium": 40, "x": 1, "x": {"y": 1, "y": 2}}}': (
        1,
        0.0,
        0.0,
        40.0,
        0.0,
    ),
    '{"envelope seal": [1], "found": 2, "features": {}}': (1, *[0.0] * 4),
}

MALFORMED_PAYLOADS = {
    "not_json": [
        None,
        "",
        "null",
        "7",
        '""',
        '[{"features": {}}]',
        '{"features": {}',
        '{"features": {}} tail',
        '{"features": {}}}',
        '{"features": {}}, {"features": {}}',
        "{'features': {}}",
        '{"count": NaN, "features": {}}',
        '{"count": 01, "features": {}}',
        '{"extra": [tru], "features": {}}',
        '{"count": NaN, "features": []}',
        '{"features": {"x": 01}}',
        '{"count":7,"day_sum":5,"features":{}}],"x":[1',
        '{}],"found":[{},{"features": {}}',
        '{"features": {}},{}]}',
    ],
    "no_features": [
        "{}",
        '{"features": null}',
        '{"features": []}',
        '{"features": "{}"}',
        '{"count": "n/a"}',
    ],
    "bad_field": [
        '{"count": "3", "features": {}}',
        '{"count": true, "features": {}}',
        '{"day_sum": [1], "features": {}}',
        '{"features": {"reputation": {}}}',
        '{"count": {"a": 1, "a": 2}, "features": {}}',
    ],
    "out_of_range": ['{"count": 1e30, "features": {}}'],
}


def test_payloads_are_decoded_or_quarantined_unchanged_without_duplicates_on_rerun(
    spark, tmp_path
):
    expected_by_payload = {
        payload: (None, *fields) for payload, fields in VALID_PAYLOADS.items()
    }
    for reason, payloads in MALFORMED_PAYLOADS.items():
        expected_by_payload |= {payload: (reason, *[None] * 5) for payload in payloads}
    transactions = [(repr(payload)[:60], payload) for payload in expected_by_payload]
    data_dir = write_tables(tmp_path / "in", billing_transactions=transactions)

    run_payload_decoding(spark, data_dir, str(tmp_path))
    decoded_df = run_payload_decoding(spark, data_dir, str(tmp_path))

    assert_rows_equal(
        decoded_df,
        [(txn_id, *expected_by_payload[payload]) for txn_id, payload in transactions],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine").select("payload", "problem"),
        [
            (payload, reason)
            for reason, payloads in MALFORMED_PAYLOADS.items()
            for payload in payloads
        ],
    )


def test_amounts_round_half_up_and_default_to_zero_when_unparseable(spark):
    expected_by_payload = {
        '{"day_sum": 1.005, "reputation_sum": -2.675}': ("1.01", "-2.68"),
        '{"day_sum": "5", "reputation_sum": 1E1}': ("0.00", "10.00"),
        '{"day_sum": 5, "reputation_sum": 5': ("0.00", "0.00"),
        '{"nested": {"day_sum": 5}, "reputation_sum": true}': ("0.00", "0.00"),
        '{"day_sum":5,"features":{}}],"x":[1': ("0.00", "0.00"),
        '{"day_sum": {"a": 1, "a": 2}, "reputation_sum": 2}': ("0.00", "2.00"),
        None: ("0.00", "0.00"),
    }
    assert_rows_equal(
        with_amounts(
            make_df(
                spark, "payload string", [(payload,) for payload in expected_by_payload]
            )
        ),
        [
            (payload, *map(Decimal, amounts))
            for payload, amounts in expected_by_payload.items()
        ],
    )


def test_out_of_range_amount_raises(spark):
    with pytest.raises(SparkRuntimeException, match="out of range: 1.0E30"):
        with_amounts(
            make_df(spark, "payload string", [('{"day_sum": 1e30}',)])
        ).collect()


def test_deal_terms(spark, tmp_path):
    features_template = '"features": {"premium": 90, "reputation": %d}'
    payloads = {
        "absent": '{"day_sum": 100, "reputation_sum": 50, %s}'
        % (features_template % 30),
        "tie": '{"count": 2, "day_sum": 50, "reputation_sum": 50, %s}'
        % (features_template % 60),
        "short": '{"count": null, "day_sum": 10, "features": {"premium": 29.5}}',
        "tenth": '{"count": 0.5, "day_sum": 0.1, "features": {"premium": 0.5}}',
        "fifth": '{"count": 0.5, "day_sum": 0.2, "reputation_sum": 0.3, %s}'
        % (features_template % 45),
        "cut": '{"count": 1, "feat',
        "rich": '{"day_sum": 1e25, "features": {"premium": 40, "reputation": 1e25}}',
        "huge": '{"count": 1e40, "features": {}}',
    }
    expected_terms = {
        ("absent",): (True, 1, 90, False),
        ("tie",): (True, 2, 60, False),
        ("short",): (True, 0, 30, True),
        ("absent", "tie", "absent", None, "unknown"): (True, 3, 180, False),
        ("short", "tenth"): (True, 0, 30, False),
        ("tenth", "fifth"): (True, 1, 45, False),
        (None,): (True, 0, 30, True),
        ("absent", "cut"): (False, None, None, None),
        ("huge",): (False, None, None, None),
        ("huge", "tie"): (False, None, None, None),
        ("rich", "tie"): (True, 3, 130, False),
    }
    eligible_deals = [
        (repr(txn_ids), "won", None, list(txn_ids)) for txn_ids in expected_terms
    ]
    ineligible_deals = [
        ("x", "Won", None, ["tie"]),
        ("y", "won", None, []),
        ("z", "won", None, None),
    ]
    data_dir = write_tables(
        tmp_path,
        crm_deals=eligible_deals + ineligible_deals,
        billing_transactions=payloads.items(),
    )
    assert_rows_equal(
        assignment.deal_terms(spark, data_dir),
        [(repr(txn_ids), *row) for txn_ids, row in expected_terms.items()],
    )


def test_validation_returns_first_applicable_reject_reason(spark, tmp_path):
    today = NOON.date()
    malformed_dates = [
        "2023-02-29",
        "2024-1-05",
        " 2024-11-05",
        "2024-11-05\n",
        "2024-11-05T00",
        " ",
    ]
    cases = [
        ("good", None, today, None),
        ("good", "", today, None),
        ("good", "2024-02-29", date(2024, 2, 29), None),
        *(
            ("missing", raw_date, None, "bad_start_date")
            for raw_date in malformed_dates
        ),
        ("missing", None, today, "deal_not_found"),
        ("spaced", None, today, "not_won"),
        ("blank", None, today, "not_won"),
        ("empty", None, today, "no_transactions"),
    ]
    requests = [
        (n, deal_id, NOON, None, raw_date, "team")
        for n, (deal_id, raw_date, _, _) in enumerate(cases)
    ]
    deals = [
        ("good", "won", None, [None]),
        ("spaced", "won ", None, ["txn"]),
        ("blank", None, None, None),
        ("empty", "won", None, []),
    ]
    data_dir = write_tables(tmp_path, deal_requests=requests * 2, crm_deals=deals)
    assert_rows_equal(
        assignment.validate_deals(spark, data_dir),
        [
            (n, deal_id, start_date, reason)
            for n, (deal_id, _, start_date, reason) in enumerate(cases)
        ],
    )


def test_out_of_range_service_period_has_null_end_date(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        deal_requests=[(1, "deal", NOON, [7], None, "team")],
        crm_deals=[("deal", "won", None, ["txn"])],
        billing_transactions=[("txn", '{"features": {"reputation": 99999999999}}')],
        manager_roster=[(7, None)],
    )
    assert_rows_equal(
        assignment.manager_load(spark, data_dir), [(1, 7, NOON.date(), None, 0, 0, 0)]
    )
