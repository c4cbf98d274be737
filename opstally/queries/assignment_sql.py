"""DuckDB reference queries for the assignment reports with default parameters."""

_JSON_PATHS = {
    "orgs": "$.count",
    "day_sum": "$.day_sum",
    "reputation_sum": "$.reputation_sum",
    "premium_days": "$.features.premium",
    "reputation_days": "$.features.reputation",
}

_HAS_BAD_FIELD = " OR ".join(
    f"json_type(document, '{path}') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')"
    for path in _JSON_PATHS.values()
)

_FIELDS = ", ".join(
    f"""CASE WHEN problem IS NOT NULL THEN NULL
             WHEN json_type(document, '{path}') IS NULL THEN {int(name == "orgs")}
             ELSE coalesce(TRY_CAST(document ->> '{path}' AS DECIMAL(18, 6)), 0) END AS {name}"""
    for name, path in _JSON_PATHS.items()
)

_PAYLOADS = f"""
SELECT txn_id, problem, {_FIELDS}
FROM (
    SELECT txn_id, if(json_valid(payload), payload, 'null') AS document,
           CASE WHEN json_type(document) <> 'OBJECT' THEN 'not_json'
                WHEN json_type(document, '$.features') IS DISTINCT FROM 'OBJECT' THEN 'no_features'
                WHEN {_HAS_BAD_FIELD} THEN 'bad_field' END AS problem
    FROM billing_transactions
)"""

_REQUESTS = "SELECT DISTINCT *, ts::DATE AS log_day FROM deal_requests"

_CANDIDATES = f"""
SELECT DISTINCT request_id, deal_id, log_day, account_id, coalesce(orgs, 0) AS total_orgs
FROM (SELECT *, unnest(managers) AS account_id FROM ({_REQUESTS}))
JOIN manager_roster USING (account_id)"""

COUNTED_RENEWALS = """
SELECT * FROM renewal_plan
WHERE plan_type IN ('продление1', 'продление2')
  AND product IN ('premium_norm', 'premium_lite', 'reputation')"""

ACCOUNT_FIRST_SEEN = """
SELECT object_id AS account_id, min(ts) AS first_seen FROM activity_log
WHERE object_type IN ('user', 'user_data') AND object_id IS NOT NULL GROUP BY ALL"""

LATEST_ASSIGNMENTS = """
SELECT *, ts::DATE AS log_day FROM assignment_log
QUALIFY row_number() OVER (PARTITION BY crm_deal_id, ts::DATE ORDER BY ts DESC, entry_id DESC) = 1
"""

VALIDATE_DEALS = rf"""
SELECT request_id, r.deal_id,
       CASE WHEN coalesce(start_date, '') = '' THEN log_day
            WHEN regexp_full_match(start_date, '\d{{4}}-\d\d-\d\d')
            THEN TRY_CAST(start_date AS DATE) END AS start_day,
       CASE WHEN start_day IS NULL THEN 'bad_start_date'
            WHEN d.deal_id IS NULL THEN 'deal_not_found'
            WHEN status IS DISTINCT FROM 'won' THEN 'not_won'
            WHEN coalesce(len(transaction_ids), 0) = 0 THEN 'no_transactions' END AS reject_reason
FROM ({_REQUESTS}) r LEFT JOIN crm_deals d ON r.deal_id = d.deal_id
"""

DECODE_PAYLOADS = f"""
SELECT txn_id, problem, trunc(orgs)::BIGINT AS orgs, day_sum::DOUBLE AS day_sum,
       reputation_sum::DOUBLE AS reputation_sum, premium_days::DOUBLE AS premium_days,
       reputation_days::DOUBLE AS reputation_days
FROM ({_PAYLOADS})
"""

DEAL_TERMS = f"""
WITH sums AS (
    SELECT deal_id, count(problem) = 0 AS payload_ok, coalesce(sum(orgs), 0) AS orgs,
           coalesce(if(sum(day_sum) > sum(reputation_sum), sum(premium_days), sum(reputation_days)),
                    0) AS days
    FROM (SELECT DISTINCT deal_id, unnest(transaction_ids) AS txn_id
          FROM crm_deals WHERE status = 'won')
    LEFT JOIN ({_PAYLOADS}) USING (txn_id)
    GROUP BY deal_id
)
SELECT deal_id, payload_ok, if(payload_ok, trunc(orgs), NULL)::BIGINT AS orgs_in_deal,
       if(payload_ok, trunc(greatest(days, 30)), NULL)::BIGINT AS duration_days,
       if(payload_ok, days < 30, NULL) AS was_floored
FROM sums
"""

DEAL_BILLING_GAPS = """
WITH claims AS (
    SELECT txn_id, count(DISTINCT deal_id) AS claimants, min(deal_id) AS first_deal_id
    FROM (SELECT deal_id, unnest(transaction_ids) AS txn_id FROM crm_deals WHERE status = 'won')
    WHERE txn_id IS NOT NULL GROUP BY ALL
)
SELECT txn_id,
       CASE WHEN b.txn_id IS NULL THEN 'not_billed' WHEN claimants > 1 THEN 'shared'
            WHEN claimants IS NULL THEN 'unclaimed' END AS problem,
       coalesce(claimants, 0) AS won_deals, first_deal_id
FROM claims FULL JOIN billing_transactions b USING (txn_id)
WHERE problem IS NOT NULL
"""

MONTHLY_RENEWAL_LOAD = f"""
WITH starts AS (
    SELECT pm_id, date_trunc('month', ts_from)::DATE AS month_start, count(DISTINCT org_id) AS orgs
    FROM ({COUNTED_RENEWALS}) GROUP BY ALL
),
ends AS (
    SELECT pm_id, date_trunc('month', ts_to)::DATE AS month_start, count(DISTINCT org_id) AS orgs
    FROM ({COUNTED_RENEWALS}) GROUP BY ALL
)
SELECT pm_id, month_start, coalesce(starts.orgs, 0) AS starting_orgs,
       coalesce(ends.orgs, 0) AS ending_orgs
FROM starts FULL JOIN ends USING (pm_id, month_start)
WHERE pm_id IS NOT NULL AND month_start IS NOT NULL
"""

MANAGER_LOAD = f"""
WITH accepted AS (
    SELECT request_id, start_day, start_day + duration_days::INT AS end_day
    FROM ({VALIDATE_DEALS}) JOIN ({DEAL_TERMS}) USING (deal_id)
    WHERE reject_reason IS NULL AND payload_ok
),
months AS ({MONTHLY_RENEWAL_LOAD})
SELECT request_id, account_id, start_day, end_day, total_orgs,
       coalesce(s.starting_orgs, 0) AS start_month_orgs,
       coalesce(e.ending_orgs, 0) AS end_month_orgs
FROM accepted JOIN ({_CANDIDATES}) USING (request_id)
LEFT JOIN months s ON s.pm_id = account_id AND s.month_start = date_trunc('month', start_day)
LEFT JOIN months e ON e.pm_id = account_id AND e.month_start = date_trunc('month', end_day)
"""

SAME_DAY_LOAD = f"""
SELECT request_id, account_id, coalesce(sum(orgs_in_deal), 0)::BIGINT AS today_orgs,
       today_orgs + total_orgs AS total_orgs_with_today
FROM ({_CANDIDATES})
LEFT JOIN assignment_log
    ON manager_id = account_id AND ts::DATE = log_day AND crm_deal_id <> deal_id
GROUP BY request_id, account_id, total_orgs
"""

NOVICE_MANAGERS = f"""
SELECT account_id, first_seen, (DATE '2024-10-23' - first_seen::DATE)::INT AS days_since_first
FROM ({ACCOUNT_FIRST_SEEN}) JOIN manager_roster USING (account_id)
WHERE days_since_first < 183
"""


def _soft_filter_sql(input_cte: str, condition: str, label: str) -> str:
    """Build SQL that filters each request's candidates; if none pass, keep all and add ``label``."""
    return f"""
    SELECT * REPLACE (if(bool_or({condition}) OVER request, skipped, skipped || ['{label}'])
                      AS skipped)
    FROM {input_cte} WINDOW request AS (PARTITION BY request_id)
    QUALIFY ({condition}) OR NOT bool_or({condition}) OVER request"""


SOFT_FILTER_CASCADE = f"""
WITH loaded AS (
    SELECT request_id, account_id, total_orgs, start_month_orgs, end_month_orgs,
           orgs_in_deal + today_orgs AS x,
           coalesce(log_day - first_seen::DATE < 183, false) AS novice, []::VARCHAR[] AS skipped
    FROM ({MANAGER_LOAD})
    JOIN ({SAME_DAY_LOAD}) USING (request_id, account_id)
    JOIN ({_REQUESTS}) USING (request_id)
    JOIN ({DEAL_TERMS}) USING (deal_id)
    LEFT JOIN ({ACCOUNT_FIRST_SEEN}) USING (account_id)
),
by_start AS ({_soft_filter_sql("loaded", "start_month_orgs + x <= 20", "start_month_orgs_less_than_20")}),
by_end AS ({_soft_filter_sql("by_start", "end_month_orgs + x <= 15", "end_month_orgs_less_than_15")}),
by_total AS ({_soft_filter_sql("by_end", "total_orgs + x <= 140", "total_orgs_less_than_140")}),
by_day AS ({_soft_filter_sql("by_total", "x <= 3", "today_orgs_less_than_3")}),
by_seniority AS ({_soft_filter_sql("by_day", "novice", "novice")})
SELECT request_id, account_id, coalesce(array_to_string(skipped, ','), '') AS unapplied_filters
FROM by_seniority
"""

INDEPENDENT_REQUEST_GROUPS = f"""
WITH RECURSIVE requests AS ({_REQUESTS}),
links AS (
    SELECT a.request_id, b.request_id AS neighbour FROM requests a JOIN requests b USING (log_day)
    WHERE a.deal_id = b.deal_id OR list_has_any(a.managers, b.managers)
),
reached AS (
    SELECT request_id, request_id AS origin FROM requests
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (request_id) WHERE origin < neighbour
)
SELECT request_id, log_day AS request_day, group_id, count(*) OVER members AS group_size,
       count(DISTINCT pool) OVER members AS group_pools
FROM (SELECT request_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN requests USING (request_id)
WINDOW members AS (PARTITION BY group_id)
"""

SKIPPED_RULE_REPORT = f"""
WITH entries AS (
    SELECT *, list_distinct(unapplied_filters) AS labels,
           count(*) OVER (PARTITION BY log_day) AS whole_day
    FROM ({LATEST_ASSIGNMENTS})
)
SELECT log_day, rule_label, count(*) AS decisions, sum(orgs_in_deal)::BIGINT AS orgs,
       count(*) / whole_day AS share_of_day
FROM (SELECT *, unnest(if(len(labels) = 0, ['none'], labels)) AS rule_label FROM entries)
GROUP BY log_day, rule_label, whole_day
"""

MANAGER_DAILY_OVERLOAD = f"""
WITH running AS (
    SELECT *, sum(orgs_in_deal) OVER (PARTITION BY manager_id, log_day ORDER BY ts, entry_id)
               AS so_far
    FROM ({LATEST_ASSIGNMENTS})
)
SELECT manager_id, log_day, sum(orgs_in_deal)::BIGINT AS today_orgs, count(*) AS deals,
       first(crm_deal_id ORDER BY ts, entry_id) FILTER (so_far > 3) AS crossing_deal_id,
       min(ts) FILTER (so_far > 3) AS crossed_at,
       manager_id IN (SELECT account_id FROM manager_roster) AS in_roster
FROM running GROUP BY manager_id, log_day HAVING today_orgs > 3
"""

STALE_ASSIGNMENTS = f"""
SELECT crm_deal_id, ts, manager_id, e.orgs_in_deal AS logged_orgs, t.orgs_in_deal,
       CASE WHEN d.deal_id IS NULL THEN 'deal_not_found'
            WHEN status IS DISTINCT FROM 'won' THEN 'not_won'
            WHEN t.deal_id IS NULL THEN 'no_transactions'
            WHEN NOT payload_ok THEN 'bad_payload'
            WHEN manager_id NOT IN (SELECT account_id FROM manager_roster) THEN 'manager_left'
            WHEN e.orgs_in_deal <> t.orgs_in_deal THEN 'size_changed' END AS reason
FROM (SELECT DISTINCT ON (crm_deal_id) * FROM assignment_log ORDER BY ts DESC, entry_id DESC) e
LEFT JOIN crm_deals d ON d.deal_id = crm_deal_id
LEFT JOIN ({DEAL_TERMS}) t ON t.deal_id = crm_deal_id
WHERE reason IS NOT NULL
"""
